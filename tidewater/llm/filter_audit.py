"""How document filters interact: what each removes in every order of applying them.

A filter that removes much when it comes first may remove next to nothing after
the others. The documents are read once and counted by which filters they fail, as
one bit a filter. At most 32 such cells a source stand for all its documents, and a
recursive query takes them through every order: each level adds a filter that is
not in the order yet and counts what this step removes.

Odd input: a missing text is an empty one, a missing source the source ''. Rows that
repeat a ``doc_id`` all count; equal ids are not smaller than each other, and a row
without an id is nobody's copy. Repeated labels of a document count once, set if any
of them is. Further columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import let, words
from tidewater.session import read_table, run_folder, write_table

# Filters by letter. A document fails:
#   A  with under 200 words
#   B  if fewer than half of its words are distinct
#   C  if over 2% of its characters are capital letters
#   D  if it holds one of # $ % & * |
#   E  if a document with a smaller id has the same text
LETTERS = "ABCDE"
COPY = 1 << LETTERS.index("E")

_ORDERS = """
WITH RECURSIVE steps (part, prefix, applied, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
  SELECT part, '', 0, 0L, 0L, 0L, 0L, 0L, 0L FROM {{cells}}
  UNION ALL
  SELECT c.part, s.prefix || s.f.letter, s.applied | s.f.bit,
         {kept}, {removed}, {redundant}, {unique}, {good}, {toxic}
  FROM (SELECT part, prefix, applied, explode(filter({filters}, f -> applied & f.bit = 0)) AS f FROM steps) s
  JOIN {{cells}} c ON c.part = s.part
)
SELECT * FROM steps LIMIT ALL
"""


def _total(count: str, condition: str) -> str:
    """SQL for the sum of ``count`` over a source's cells ``x`` that meet ``condition``."""
    return f"aggregate(filter(c.cells, x -> {condition}), 0L, (n, x) -> n + x.{count})"


def own_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails by itself."""

    def bits(found: Column) -> Column:
        n = F.size(found)
        fails = [
            n < 200,
            100 * F.size(F.array_distinct(found)) < 50 * n,
            100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 2 * F.length(text),
            text.rlike("[#$%&*|]"),
        ]
        return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))

    return let(words(text), bits)


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part`` (source) and ``cells``: its documents counted by the filters they fail.

    Copies of a text are counted together before they are compared, so a text that
    fills a third of the table still is a handful of rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        own_failures(text).alias("mask"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("content"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    alike = ["content", "part", "mask", "good", "toxic"]
    marked = rows.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    per_id = marked.groupBy("doc_id", *alike).agg(F.count(F.lit(1)).alias("n"))
    groups = per_id.groupBy(*alike).agg(
        F.sum("n").alias("n"),
        F.min("doc_id").alias("first"),
        F.min_by("n", "doc_id").alias("n_first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_without"),
    )
    original = F.col("first") == F.min("first").over(Window.partitionBy("content"))
    originals = F.when(original, F.col("n_first")).otherwise(0) + F.col("n_without")
    split = groups.withColumn("originals", originals).select(
        "part", "good", "toxic",
        F.inline(
            F.array(
                F.struct("mask", F.col("originals").alias("docs")),
                F.struct((F.col("mask") + COPY).alias("mask"), (F.col("n") - F.col("originals")).alias("docs")),
            )
        ),
    )
    cells = split.where("docs > 0").groupBy("part", "mask").agg(
        F.sum("docs").alias("docs"),
        F.sum(F.when(F.col("good"), F.col("docs")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("docs")).otherwise(0)).alias("toxic"),
    )
    return cells.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells"))


def order_steps(cells: DataFrame, letters: str = LETTERS) -> DataFrame:
    """Every step of every order of the filters ``letters``, for each source in ``cells``.

    ``shapley`` sums what a step's filter removes over all orders.
    """
    spark = cells.sparkSession
    filters = ", ".join(f"struct('{x}' AS letter, {1 << i} AS bit)" for i, x in enumerate(letters))
    here = "x.mask & s.applied = 0 and x.mask & s.f.bit <> 0"
    query = _ORDERS.format(
        filters=f"array({filters})",
        kept=_total("docs", "x.mask & (s.applied | s.f.bit) = 0"),
        removed=_total("docs", here),
        redundant=_total("docs", "x.mask & s.applied <> 0 and x.mask & s.f.bit <> 0"),
        unique=_total("docs", "x.mask = s.f.bit"),
        good=_total("good", here),
        toxic=_total("toxic", here),
    )
    # Every level reads the cells again.
    cells = write_table(cells, run_folder(spark, "filter-cells"))
    # Orders that begin alike share their first steps, which the recursion counts once.
    steps = write_table(spark.sql(query, cells=cells), run_folder(spark, "filter-steps"))
    orders = steps.where(F.length("prefix") == len(letters)).select("part", F.col("prefix").alias("filter_order"))
    at = F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step")
    every = orders.select("part", "filter_order", at).withColumn("prefix", F.expr("left(filter_order, step)"))
    metrics = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    own = Window.partitionBy("part", F.right("prefix", F.lit(1)))
    return every.join(steps, ["part", "prefix"]).select(
        "part", "filter_order", "step", *metrics, F.sum("removed").over(own).alias("shapley")
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """All orders of the five filters over the documents of every source."""
    cells = failure_cells(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return order_steps(cells)
