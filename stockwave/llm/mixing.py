"""Mix the sources of a corpus to target weights, repeating or leaving out whole documents.

Each source gets a target number of words. Every document of the source is
taken as many whole times as the target covers the source for certain, and
the rest of the target is filled by Pareto order sampling: documents are
ranked by their random odds divided by their inclusion odds, and the first
ones are taken until the next one no longer fits. A second pass goes on in the
same order with the documents that still do, and the one whose size comes
nearest to the words still missing closes the gap. The size of the sample is
thus fixed while documents keep unequal chances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwave.plans.storage import Rounds

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_copies: int) -> DataFrame:
    """Target words of each source: source, source_size, documents, target.

    Sources in code point order, null last, take the weights in turn. All
    targets sum to ``share`` of all words. No target exceeds ``max_copies``
    times its source; what it would exceed goes to the others by weight. The
    windows below see one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    weighed = (
        sources.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(max_copies))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("words", F.sum("source_size").over(everything) * share)
        .withColumn("all_weights", F.sum("weight").over(everything))
    )
    # Raise all targets together, each in proportion to its weight: sources fill up in the order of
    # fills_at, and the level at which the words run out is the lowest one seen before a source fills.
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("words") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weights = F.col("all_weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levelled = weighed.withColumn("level", left / open_weights)
    open_level = F.min(F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", "level"))).over(everything)["level"]
    target = F.least("most", F.coalesce(open_level * F.col("weight"), F.col("most")))
    return levelled.select("source", "source_size", "documents", target.alias("target"))


def words_missing(chosen: DataFrame) -> DataFrame:
    """Words that the documents chosen so far leave open in each source: of, missing."""
    taken = F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0))
    return chosen.groupBy(F.col("source").alias("of")).agg((F.first("rest") - taken).alias("missing"))


def take_in_order(chosen: DataFrame, missing: DataFrame) -> DataFrame:
    """Choose further documents in the order of place, for as long as they fit into the words missing.

    Documents too long for that are passed over. Sums run within slices of a source and over its slices.
    """
    still = chosen.join(missing, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    still = still.withColumn("open", ~F.col("fits") & (F.col("missing") > 0) & (F.col("size") <= F.col("missing")))
    size = F.when(F.col("open"), F.col("size")).otherwise(0)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = still.groupBy("source", "slice").agg(F.sum(size).alias("in_slice")).select(
        F.col("source").alias("of"), F.col("slice").alias("of_slice"), F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)).alias("before")
    )
    upto = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return (
        still.withColumn("in_slice", F.sum(size).over(upto))
        .join(slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("of_slice")))
        .withColumn("fits", F.col("fits") | (F.col("open") & (F.col("before") + F.col("in_slice") <= F.col("missing"))))
        .select(chosen.columns)
    )


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    max_copies: int = 2,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    ``docs`` needs doc_id, text and source; other columns are ignored. Size
    is the number of words, 0 for a null or empty text. ``importance`` (over
    the columns source and size) multiplies a document's inclusion odds; by
    default it grows with the logarithm of the size, as long documents are
    worth more repeats than fragments. Copies of a row share their random
    number; ties go by doc_id and size, so reruns agree. A source of empty
    texts has the target 0. An empty table gives no rows.
    """
    if importance is None:
        importance = F.log(F.col("size") + 2.0)
    rounds = Rounds(spark, "source-mix")
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    row = F.monotonically_increasing_id().alias("row")
    sizes = rounds.save(docs.select(F.col("doc_id").cast("long"), "source", words.alias("size"), row))
    targets = rounds.save(source_targets(sizes, weights, share, max_copies))

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + 0.5) / float(1 << 53)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - whole * F.col("source_size")
    # Odds of the extra copy; what all documents of a source share in their odds does not change their order.
    ranked = (
        sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("whole", whole)
        .withColumn("rest", rest)
        .withColumn("odds", uniform / (1 - uniform) / importance)
        .withColumn("place", F.col("odds") / (1 + F.col("odds")))
        # A source of n documents is summed in about sqrt(n) slices of as many documents each.
        .withColumn("slice", F.floor(F.col("place") * F.ceil(F.sqrt("documents"))))
    )
    chosen = ranked.withColumn("fits", F.lit(False))
    for _ in range(2):
        chosen = rounds.save(take_in_order(chosen, rounds.save(words_missing(chosen))))
    missing = rounds.save(words_missing(chosen))
    off = F.abs(F.col("missing") - F.col("size"))
    last = (
        chosen.where(~F.col("fits")).join(missing, F.col("source").eqNullSafe(F.col("of"))).where(off < F.col("missing"))
        .groupBy("source").agg(F.min(F.struct(off.alias("off"), "place", "doc_id", "row")).alias("best"))
    )
    last = rounds.save(last.select(F.col("best.row").alias("last_row")))
    extra = (F.col("fits") | F.col("last_row").isNotNull()).cast("long")
    return (
        chosen.join(last, F.col("row") == F.col("last_row"), "left")
        .withColumn("copies", F.col("whole") + extra)
        .select("doc_id", "source", "size", "source_size", "target", "copies")
    )


def take_mix(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them; rows that share a doc_id are taken equally often."""
    copies = mixed.groupBy(F.col("doc_id").alias("of")).agg(F.max("copies").alias("_copies")).where(F.col("_copies") > 0)
    taken = docs.join(copies, docs["doc_id"].cast("long").eqNullSafe(F.col("of")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(docs.columns)
