"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. Its documents are expected to be
taken ``target / size`` times: the whole part of that number is taken for
certain, and the rest decides the odds of one more copy. For that last copy
documents are ranked by the odds of a random number divided by their inclusion
odds, and taken in that order until the target is met.

The random number is a hash of the row, so reruns agree. The rank at which a
source's target is met is found from sums over spans of the rank, then over the bins
of one span, and then row by row within one bin, so no source is ever sorted in one task.

Texts that are NULL or empty have size 0. A NULL source is a source like any
other. Identical rows are taken or left together. An empty table gives an
empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import word_count
from tidewater.session import read_table, run_folder, write_table

CYCLE = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
# Ranks are summed over spans of bins, then over the bins of one span.
BINS = 1 << 16
SPAN_BINS = 1 << 8


def source_targets(sizes: DataFrame, cycle: tuple[int, ...] = CYCLE, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """One row per source with its ``source_size`` and ``target``.

    Sources in code point order, NULL last, get the weights of ``cycle`` in
    turn. They share ``share`` times all words by weight, but none gets more
    than ``most`` times its size; what it can't take goes to the others.
    Ordering sources by the level at which they fill up gives the final level
    directly. The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    weighed = totals.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(cycle)))
    everything = Window.partitionBy()
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    filled = (
        weighed.withColumn("most", F.col("source_size") * float(most))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * share)
        .withColumn("taken_before", F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("total") - F.col("taken_before")) / F.col("weight_left"))
        # The first source that its level doesn't fill sets the level for all after it.
        .withColumn("final", F.min(F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"])
    )
    target = F.least(F.col("most"), F.coalesce(F.col("final") * F.col("weight"), F.col("most")))
    return filled.select("source", F.col("source_size").cast("long").alias("source_size"), target.alias("target"))


def _rank(draw: Column, preference: Column) -> Column:
    """Rank in (0, 1) by the odds of the draw over the document's inclusion odds.

    Within a source those odds are ``preference`` times a common factor, which
    changes no order and is left out.
    """
    odds = draw / (1 - draw) / preference
    return odds / (1 + odds)


def _draw(docs: DataFrame, seed: int) -> Column:
    """A number in (0, 1) that depends on the row and the seed only."""
    h = F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])
    return (F.shiftrightunsigned(h, 12).cast("double") + 0.5) / float(1 << 52)


def _reaching(binned: DataFrame, goals: DataFrame, part: str, where: Column | None = None) -> DataFrame:
    """Per source, the ``part`` of the ranks in which its words reach those wanted, and the words ``before`` it.

    ``where`` keeps to the parts that ``before`` leads up to.
    """
    same = F.col("source").eqNullSafe(F.col("goal_source"))
    upto = F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy(part))
    return (
        binned.groupBy("source", *dict.fromkeys(["span", part]))
        .agg(F.sum("size").alias("words"))
        .join(goals, same if where is None else same & where)
        .withColumn("upto", upto)
        .where("upto >= wanted")
        .groupBy("goal_source")
        .agg(F.min(F.struct(part, (F.col("upto") - F.col("words")).alias("before"), "wanted")).alias("b"))
        .select("goal_source", F.col(f"b.{part}").alias(f"cut_{part}"), "b.before", "b.wanted")
    )


def mix_plan(ranked: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: the ``certain`` copies, and up to which rank one more is taken.

    ``ranked`` has source, size and rank of every document.
    """
    certain = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = targets.select(
        F.col("source").alias("goal_source"),
        "source_size",
        "target",
        certain.alias("certain"),
        (F.col("target") - certain * F.col("source_size")).alias("wanted"),
    )
    binned = ranked.withColumn("bin", F.floor(F.col("rank") * BINS)).withColumn("span", F.expr(f"bin div {SPAN_BINS}"))
    spans = _reaching(binned, goals.withColumn("before", F.lit(0)), "span")
    reached = _reaching(binned, spans, "bin", F.col("span") == F.col("cut_span"))
    off = F.abs(F.col("upto") - F.col("wanted"))
    off_before = F.abs(F.col("before") - F.col("wanted"))
    # Within that bin, the cut lies where the words taken come nearest.
    cuts = (
        binned.join(reached, F.col("source").eqNullSafe(F.col("goal_source")) & (F.col("bin") == F.col("cut_bin")))
        .withColumn("upto", F.col("before") + F.sum("size").over(Window.partitionBy("goal_source").orderBy("rank")))
        .groupBy(F.col("goal_source").alias("cut_source"))
        .agg(
            F.first("cut_bin").alias("cut_bin"),
            F.min(F.struct(off.alias("off"), "rank")).alias("nearest"),
            F.first(off_before).alias("off_before"),
        )
        .select("cut_source", "cut_bin", F.when(F.col("nearest.off") < F.col("off_before"), F.col("nearest.rank")).otherwise(-1.0).alias("cut"))
    )
    return goals.join(cuts, F.col("goal_source").eqNullSafe(F.col("cut_source")), "left").select(
        "goal_source", "source_size", "target", "certain", F.coalesce("cut_bin", F.lit(BINS)).alias("cut_bin"), "cut"
    )


def _with_copies(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """``ranked`` with ``copies``; the plan has one row per source."""
    bin_ = F.floor(F.col("rank") * BINS)
    more = (bin_ < F.col("cut_bin")) | ((bin_ == F.col("cut_bin")) & (F.col("rank") <= F.col("cut")))
    return ranked.join(plan, F.col("source").eqNullSafe(F.col("goal_source"))).withColumn(
        "copies", (F.col("certain") + F.when(more, 1).otherwise(0)).cast("int")
    )


def _preference(size: Column) -> Column:
    """Longer documents are somewhat likelier to get the extra copy: they hold more context."""
    return F.log10(size + 10)


def _ranked(docs: DataFrame, seed: int) -> list[Column]:
    size = word_count(docs["text"])
    return [docs["source"], size.alias("size"), _rank(_draw(docs, seed), _preference(size)).alias("rank")]


def _planned(docs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """The stored sizes and ranks of all documents, and the stored plan."""
    spark = docs.sparkSession
    ranked = write_table(docs.select("doc_id", *_ranked(docs, seed)), run_folder(spark, "mix-ranks"))
    return ranked, write_table(mix_plan(ranked, source_targets(ranked)), run_folder(spark, "mix-plan"))


def mix_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it."""
    _, plan = _planned(docs, seed)
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *_ranked(docs, seed))
    taken = _with_copies(packed, plan).where("copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes."""
    ranked, plan = _planned(read_table(spark, folder, "documents"), seed=1)
    return _with_copies(ranked, plan).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
