"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import os
import json
from collections import Counter
from decimal import Decimal

import duckdb

from supporter_analytics.schemas import TABLES


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return Decimal(value).quantize(Decimal("0.01"))
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    return value


def rows_of_spark(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql, columns=None, nonempty=True):
    if columns is not None:
        assert df.columns == columns, df.columns
    ours = Counter(rows_of_spark(df))
    theirs = Counter(rows_of_duck(con, sql))
    if nonempty:
        assert sum(ours.values()) > 0, "empty result"
    missing = theirs - ours
    extra = ours - theirs
    assert not missing and not extra, (
        f"{sum(ours.values())} vs {sum(theirs.values())} rows; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )


def parsed_json(text):
    return json.loads(text)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def weekly_texts(con, since=dt.date(2021, 1, 1)):
    """Different texts sent and received per week, collected text by text. A week counts once somebody has written in."""
    sent, received = {}, {}
    for text, direction, when in con.sql("select id, direction, sent_at from text_messages").fetchall():
        monday = when.date() - dt.timedelta(days=when.weekday())
        if monday >= since:
            {"outgoing": sent, "incoming": received}[direction].setdefault(monday, set()).add(text)
    return {week: (len(sent[week]) if week in sent else None, len(texts)) for week, texts in received.items()}


def by_week(df):
    return {row.week: (row.total_outgoing, row.total_incoming) for row in df.collect()}
