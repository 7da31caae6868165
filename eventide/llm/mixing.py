"""Mix document sources to target weights within a total word budget.

Every document gets a hash-random key.  Within each source the documents are
taken in key order until the source's budget is used up; a source whose budget
exceeds its size is repeated in whole epochs first.  Prefix sums run over
ranges of the key, so only the one range that holds a source's cut is ever
sorted, and the decision for every document follows from its own key and one
small row per source: the texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide import session
from eventide.operators.joins import broadcast_if_bounded

WORD = r"[^\x20\x09-\x0D]+"

# The top bits of the key name its range: 1024 ranges per source.
RANGE_BITS = 10


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixing_key(seed: int) -> Column:
    """A document's place in the random order of its source; copies share it."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def repeating_weights(*weights: float) -> Column:
    """Weights dealt out in turn to the sources in code point order, null last."""
    table = F.array(*[F.lit(float(w)) for w in weights])
    return F.element_at(table, ((F.col("source_rank") - 1) % len(weights) + 1).cast("int"))


def measure(documents: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, source, size in words and mixing key of every document."""
    return documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), mixing_key(seed).alias("mix_key")
    )


def source_targets(
    source_sizes: DataFrame, weight: Column, share: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """Each source's target in words, from its weight and size.

    ``share`` of all words is dealt out by weight.  A target stops at
    ``max_epochs`` times the source's size and the excess goes to the other
    sources, by weight again: sources are visited in the order in which a
    rising water level fills them, which settles all rounds of resharing in one
    pass.  ``weight`` may use ``source`` and ``source_rank``.  The windows here
    hold one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_level", "source_rank")
    upto_here = by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.col("source_size") * F.lit(float(max_epochs))
    ranked = (
        source_sizes.withColumn("source_rank", F.row_number().over(by_name))
        .withColumn("weight", weight)
        .withColumn("full", limit)
        .withColumn("full_level", F.col("full") / F.col("weight"))
    )
    dealt = ranked.withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
    filled = dealt.withColumn(
        "is_full",
        F.col("budget") - (F.sum("full").over(upto_here) - F.col("full"))
        >= F.col("full_level") * F.sum("weight").over(from_here),
    )
    left = F.col("budget") - F.sum(F.when(F.col("is_full"), F.col("full")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(~F.col("is_full"), F.col("weight")).otherwise(0.0)).over(everything)
    return filled.select(
        "source",
        "source_size",
        F.when(F.col("is_full"), F.col("full")).otherwise(left * F.col("weight") / open_weight).alias("target"),
    )


def mixing_plan(
    measured: DataFrame, weight: Column, share: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """One row per source: target, whole epochs, and the key where its budget ends.

    ``measured`` is the output of :func:`measure`, best checkpointed, as it is
    read three times.  Copies of one row share a key and are cut alike.
    Sources without any words get no words.
    """
    key_range = F.shiftright("mix_key", 64 - RANGE_BITS)
    ranges = measured.groupBy("source", key_range.alias("mix_range")).agg(F.sum("size").alias("range_size"))
    ranges = ranges.checkpoint()
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    budget = F.round("target").cast("long")
    targets = (
        source_targets(sizes, weight, share, max_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.when(F.col("source_size") > 0, budget % F.col("source_size")).otherwise(0))
        .checkpoint()
    )
    n_sources = targets.count()

    in_order = Window.partitionBy("source").orderBy("mix_range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("range_size").over(in_order), F.lit(0))
    rests = targets.select(F.col("source").alias("target_source"), "rest")
    cut_ranges = (
        ranges.withColumn("before", before)
        .join(broadcast_if_bounded(rests, n_sources), F.col("source").eqNullSafe(F.col("target_source")))
        .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("range_size")))
        .select("target_source", F.col("mix_range").alias("cut_range"), "before", "rest")
    )
    by_key = Window.partitionBy("target_source").orderBy("mix_key").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        measured.join(
            broadcast_if_bounded(cut_ranges, n_sources),
            F.col("source").eqNullSafe(F.col("target_source")) & (key_range == F.col("cut_range")),
        )
        .groupBy("target_source", "mix_key", "before", "rest")
        .agg(F.sum("size").alias("key_size"), F.count(F.lit(1)).alias("copies"))
        .withColumn("before", F.col("before") + F.coalesce(F.sum("key_size").over(by_key), F.lit(0)))
        .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("key_size")))
        .select(
            F.col("target_source").alias("cut_source"),
            F.col("mix_key").alias("cut_key"),
            F.floor((F.col("rest") - F.col("before")) / F.col("copies")).alias("cut_words"),
        )
    )
    return (
        targets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
        .select(
            F.col("source").alias("plan_source"), "source_size", "target", "epochs", "cut_key", "cut_words"
        )
        .checkpoint()
    )


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan columns of its source to every row, without a shuffle while sources are few."""
    return rows.join(
        broadcast_if_bounded(plan, plan.count()), F.col("source").eqNullSafe(F.col("plan_source"))
    )


def words_taken(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Words the mix takes of every document, repeats counted, exact to the source's budget."""
    extra = (
        F.when(F.col("mix_key") < F.col("cut_key"), F.col("size"))
        .when(F.col("mix_key") == F.col("cut_key"), F.col("cut_words"))
        .otherwise(0)
    )
    return with_plan(measured, plan).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("epochs") * F.col("size") + extra).cast("long").alias("taken"),
    )


def mixed_documents(documents: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as the plan takes it, columns unchanged.

    Documents stay whole: the one at a source's cut comes complete.
    """
    row = documents.select(
        F.struct("*").alias("document"), F.col("source"), mixing_key(seed).alias("mix_key")
    )
    copies = F.col("epochs") + F.coalesce(F.col("mix_key") <= F.col("cut_key"), F.lit(False)).cast("int")
    return (
        with_plan(row, plan)
        .where(copies > 0)
        .select("document", F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("copy"))
        .select("document.*")
    )


def mix_sources(
    documents: DataFrame, weight: Column, share: float = 1.5, max_epochs: float = 2.0, seed: int = 0
) -> DataFrame:
    """Plan a mix of all documents and report the words taken of each.

    A null text has size 0 and takes part with it; a null source is a source of
    its own; an empty table gives an empty result.  Runs with one ``seed`` agree.
    """
    session.checkpoint_dir(documents.sparkSession)
    measured = measure(documents, seed).checkpoint()
    return words_taken(measured, mixing_plan(measured, weight, share, max_epochs))
