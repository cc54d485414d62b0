"""Text expressions: report-style name casing and payload defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of letters or digits of any script with their accents, or a run of anything else.
_RUNS = r"([\p{L}\p{N}\p{M}]+|[^\p{L}\p{N}\p{M}]+)"
# Capital and small i with a dot above as a separate character.
_DOTTED = ("I\u0307", "i\u0307")


def proper_case(col: Column | str) -> Column:
    """Title-case a name the way the reports show it.

    In each maximal run of letters and digits the first character is upper
    case and the rest lower case; every other character (white space,
    hyphens, apostrophes) is kept as it is, so ``mary-jane o'NEIL`` becomes
    ``Mary-Jane O'Neil``. A separate accent belongs to its letter's run. Letters
    change one for one: those without a single capital, like ``ß``, stay.
    NULL stays NULL. Runs entirely on the JVM.
    """
    col = F.col(col) if isinstance(col, str) else col
    whole = F.replace(F.replace(col, F.lit(_DOTTED[0]), F.lit("\u0130")), F.lit(_DOTTED[1]), F.lit("\u0130"))
    runs = F.regexp_extract_all(whole, F.lit(_RUNS), 1)

    def cased(run: Column) -> Column:
        first = F.substring(run, 1, 1)
        capital = F.when(F.length(F.upper(first)) == 1, F.upper(first)).otherwise(first)
        rest = F.replace(F.lower(F.substring(run, 2, 1 << 30)), F.lit(_DOTTED[1]), F.lit("i"))
        return F.when(run.rlike(r"^[\p{L}\p{N}\p{M}]"), F.concat(capital, rest)).otherwise(run)

    return F.when(col.isNotNull(), F.array_join(F.transform(runs, cased), ""))


def or_friend(col: Column | str, default: str = "Friend") -> Column:
    """A missing name becomes ``Friend`` in a welcome payload."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(col, F.lit(default))
