"""Column expressions that encode a business rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Financial programs with a report label: program id -> designation.
DESIGNATIONS = {74: "GALA", 73: "GALU", 77: "OFAC"}

# Delivery statuses and carrier error codes that count a text as failed.
FAILED_STATUSES = ("undelivered", "failed")
FAILED_ERROR_CODES = (9, 17, 18, 345, 349, 350, 352, 21614, 30005)

# The spreadsheet's marker for a lookup that found nothing.
NOT_AVAILABLE = "#N/A"


def designation(program: Column | str, labels: dict[int, str] = DESIGNATIONS) -> Column:
    """Program id to its report label; any other or NULL program gives NULL."""
    program = F.col(program) if isinstance(program, str) else program
    expr = None
    for pid, label in labels.items():
        expr = (F.when if expr is None else expr.when)(program == pid, F.lit(label))
    return expr


def delivery_failed(status: Column | str = "status", error_code: Column | str = "error_code") -> Column:
    """A text failed: a failed status or a carrier error code. NULLs match nothing."""
    status = F.col(status) if isinstance(status, str) else status
    error_code = F.col(error_code) if isinstance(error_code, str) else error_code
    return F.coalesce(
        status.isin(*FAILED_STATUSES) | error_code.isin(*FAILED_ERROR_CODES),
        F.lit(False),
    )


def standing_unsubscribe(unsubscribed: Column | str = "dateunsubscribed",
                         resubscribed: Column | str = "dateresubscribed") -> Column:
    """Left the list and has not come back."""
    unsubscribed = F.col(unsubscribed) if isinstance(unsubscribed, str) else unsubscribed
    resubscribed = F.col(resubscribed) if isinstance(resubscribed, str) else resubscribed
    return unsubscribed.isNotNull() & resubscribed.isNull()


def strict_bigint(col: Column | str) -> Column:
    """Text to bigint when it is an optional sign and decimal digits, possibly
    surrounded by white space, within range; otherwise NULL.

    ``'12.5'``, ``'42.0'``, ``'abc'``, ``'n/a'`` and ``''`` are all NULL.
    """
    col = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(col, F.lit(" \t\n\r\f\u000b"))
    return F.when(
        trimmed.rlike(r"^[+-]?[0-9]+$"),
        trimmed.try_cast("bigint"),
    )


def is_true(col: Column | str) -> Column:
    """A boolean that is true; NULL counts as false."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(col, F.lit(False))
