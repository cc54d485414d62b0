"""What each filter removes, in every order in which the filters could run.

A document is reduced to one bit for each filter that it fails. Documents with equal bits
behave alike in all orders, so the audit needs only the number of documents in each
cell: one part of the corpus and one combination of bits. A recursive query then
builds the orders filter by filter and reads each step's figures from the cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supporter_analytics.llm.storage import stored

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

# One row for every part and every beginning of an order. ``applied`` has the
# bits of the filters so far, ``bit`` that of the last one.
STEPS_SQL = """
WITH RECURSIVE steps (part, filters, applied, bit, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
  SELECT part, '', 0, 0, 0L, 0L, 0L, 0L, 0L, 0L FROM {cells}
  UNION ALL
  SELECT part, concat(filters, letter), applied | new_bit, new_bit,
    aggregate(cells, 0L, (n, c) -> n + if(c.mask & (applied | new_bit) = 0, c.docs, 0L)),
    aggregate(cells, 0L, (n, c) -> n + if(c.mask & applied = 0 AND c.mask & new_bit <> 0, c.docs, 0L)),
    aggregate(cells, 0L, (n, c) -> n + if(c.mask & applied <> 0 AND c.mask & new_bit <> 0, c.docs, 0L)),
    aggregate(cells, 0L, (n, c) -> n + if(c.mask = new_bit, c.docs, 0L)),
    aggregate(cells, 0L, (n, c) -> n + if(c.mask & applied = 0 AND c.mask & new_bit <> 0, c.good, 0L)),
    aggregate(cells, 0L, (n, c) -> n + if(c.mask & applied = 0 AND c.mask & new_bit <> 0, c.toxic, 0L))
  FROM (
    SELECT s.part, s.filters, s.applied, c.cells, letter, 1 << (instr({letters}, letter) - 1) AS new_bit
    FROM steps s JOIN {cells} c ON c.part = s.part
    LATERAL VIEW explode(filter(split({letters}, ''), x -> x <> '' AND instr(s.filters, x) = 0)) AS letter
  )
)
SELECT * FROM steps WHERE filters <> '' LIMIT ALL
"""


# Every whole order with the figures of its five steps.
ORDERS_SQL = """
SELECT o.part, o.filters AS filter_order, o.step, s.kept, s.removed, s.redundant, s.unique_fails, s.good_lost, s.toxic_lost,
  sum(s.removed) OVER (PARTITION BY o.part, s.bit) AS shapley
FROM (
  SELECT part, filters, step, left(filters, step) AS begun
  FROM {steps} LATERAL VIEW explode(sequence(1, length({letters}))) AS step
  WHERE length(filters) = length({letters})
) o JOIN {steps} s ON s.part = o.part AND s.filters = o.begun
"""


def filter_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and failed filters: ``part`` and up to 32 ``cells``.

    E fails if a smaller id has the same text, anywhere in the table. So all
    documents of a text fail it but one: each is counted as a copy first, and then the
    one with the smallest id is moved to the cell of originals. No document has to meet its copies.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    read = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), words.alias("words"), F.length(text).alias("n_chars"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"), text.rlike("[#$%&*|]").alias("has_symbol"),
        F.xxhash64(text).alias("hash"), F.xxhash64(F.lit(1), text).alias("hash2"),
    )
    fails = [
        F.size("words") < 200,
        100 * F.size(F.array_distinct("words")) < 50 * F.size("words"),
        100 * F.col("n_capitals") > 3 * F.col("n_chars"),
        F.col("has_symbol"),
    ]
    bits = [F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(fails)]
    marked = read.select("doc_id", "part", "hash", "hash2", sum(bits[1:], bits[0]).alias("mask"))
    one = lambda name: F.coalesce(F.max((F.col(name) == 1).cast("long")), F.lit(0))
    flags = labels.groupBy("doc_id").agg(one("quality").alias("good"), one("toxic").alias("toxic"))
    marked = stored(marked.join(flags, "doc_id", "left").fillna(0, ["good", "toxic"]), "filter_marks")

    copy = F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask")
    first = marked.groupBy("hash", "hash2").agg(F.min(F.struct("doc_id", "part", "mask", "good", "toxic")).alias("first")).select("first.*")
    moved = first.select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", F.lit(1).alias("docs")), F.struct(copy, F.lit(-1).alias("docs"))
    )).alias("to")).select("part", "to.*", (F.col("good") * F.col("to.docs")).alias("good"), (F.col("toxic") * F.col("to.docs")).alias("toxic"))
    counted = marked.select("part", copy, F.lit(1).alias("docs"), "good", "toxic").union(moved).groupBy("part", "mask").agg(
        *[F.sum(c).alias(c) for c in ("docs", "good", "toxic")]
    )
    return counted.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part of the corpus, order of the five filters and step in it.

    A part is a language; documents without one form the part ``''``. In the part,
    ``kept`` documents are left after the step and ``removed`` ones went in it. ``redundant`` ones fail
    the step's filter, but had gone before, and ``unique_fails`` fail no other filter. ``good_lost`` and
    ``toxic_lost`` are the removed ones that are labelled so. ``shapley`` adds up what the
    filter removes over all orders.

    Null texts are empty. Of rows that repeat both id and text, one is the original. Repeated labels count if
    any of them is 1. Other columns are ignored, and an empty table has no parts.
    """
    spark = docs.sparkSession
    cells = stored(filter_cells(docs, labels), "filter_cells")
    steps = stored(spark.sql(STEPS_SQL, cells=cells, letters=FILTERS), "filter_steps")
    return spark.sql(ORDERS_SQL, steps=steps, letters=FILTERS)
