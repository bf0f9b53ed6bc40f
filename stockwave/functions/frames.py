"""DataFrame helpers: column checks, skew-safe row expansion and prefix maxima."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def require_columns(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the schema's columns by name, widened to the declared types.

    Extra source columns are dropped. A missing column is an error rather than
    a column of nulls, so a wrong file fails early instead of giving empty reports.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"table {table!r} lacks required columns {missing}; it has {df.columns}")
    return df.select([F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema])


def expand_counts(df: DataFrame, count_col: str, chunk: int = 65_536) -> DataFrame:
    """Replicate each row ``count_col`` times, then drop that column.

    A group of copies may hold a large share of all rows, so a count is first
    split into chunks of at most ``chunk`` rows, the chunks are spread over the
    cluster by a round-robin repartition, and only then is each chunk exploded.
    No single task materialises a hot group.
    """
    n = F.col(count_col)
    chunks = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("long")))
    )
    rows_in_chunk = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk)
    spread = chunks.repartition(F.col("_chunk"), *[F.col(c) for c in df.columns if c != count_col])
    return (
        spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), rows_in_chunk)))
        .drop("_chunk", "_copy", count_col)
    )


#: Rows of one key that a task can take; a key with more is dealt over several.
TASK_ROWS = 1_000_000

#: The busiest keys are listed up to this number. Any other key has at most one ten-thousandth of all rows.
LISTED_KEYS = 10_000


def busy_keys(rows: DataFrame, keys: list[str], task_rows: int = TASK_ROWS) -> DataFrame | None:
    """The keys with more than ``task_rows`` rows and the ``_ways`` to deal each over, or None if there are none.

    Counts are combined before they are shuffled, and at most ``LISTED_KEYS``
    keys reach the driver, so the list can be broadcast whatever the input.
    """
    counts = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / task_rows).cast("long").alias("_ways"))
    busiest = counts.where(F.col("_ways") > 1).orderBy(F.desc("_ways")).limit(LISTED_KEYS)
    listed = busiest.collect()
    return rows.sparkSession.createDataFrame(listed, busiest.schema) if listed else None


def spread_join(
    rows: DataFrame, table: DataFrame, key: str | list[str], how: str, busy: DataFrame | None, deal_by: Column | None = None
) -> DataFrame:
    """Join many rows to a smaller table without gathering a busy key's rows in one task.

    ``busy`` is what :func:`busy_keys` says of the rows; without busy keys
    this is a plain join. The rows of a busy key, null included, are dealt
    over its ways, and only its rows of the table are repeated as often.
    Rows are dealt by a hash of their values, which a repeated task gives
    again. Where rows repeat, pass a row number of a table scan as
    ``deal_by``. Works for inner, left, left_semi and left_anti joins.
    """
    keys = [key] if isinstance(key, str) else key
    if busy is None:
        return rows.join(table, keys, how)
    ways = F.broadcast(busy.select(*[F.col(k).alias(f"_busy_{k}") for k in keys], "_ways"))

    def with_ways(df: DataFrame) -> DataFrame:
        same = [F.col(k).eqNullSafe(F.col(f"_busy_{k}")) for k in keys]
        return df.join(ways, same, "left").withColumn("_ways", F.coalesce("_ways", F.lit(1)))

    number = F.xxhash64(*rows.columns) if deal_by is None else deal_by
    dealt = with_ways(rows.withColumn("_way", number)).select(*rows.columns, F.pmod("_way", "_ways").alias("_way"))
    every_way = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_ways") - 1))
    repeated = with_ways(table).select(*table.columns, every_way.alias("_way"))
    return dealt.join(repeated, [*keys, "_way"], how).drop("_way")


def prior_max(
    df: DataFrame,
    key: str,
    order: list[str],
    blocks: list[Column],
    value: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the largest ``value`` over earlier rows of the same key.

    "Earlier" follows ``order``. A plain window partitioned by the key would
    send every row of a busy key to one task, so rows are cut into blocks
    (``blocks``, ordered like ``order`` and constant over runs of it): a
    window inside each (key, block) gives the maximum before the row within
    its block, a grouped summary gives each block's maximum, and a window over
    the small summary gives the maximum of all earlier blocks. The larger of
    the two is the prefix maximum.
    """
    names = [f"_block{i}" for i in range(len(blocks))]
    blocked = df.select("*", *[b.alias(n) for b, n in zip(blocks, names)], value.alias("_value"))
    in_block = Window.partitionBy(key, *names).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = blocked.withColumn("_in_block", F.max("_value").over(in_block))
    summary = blocked.groupBy(key, *names).agg(F.max("_value").alias("_block_max"))
    earlier = Window.partitionBy(key).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(key, *names, F.max("_block_max").over(earlier).alias("_before"))
    return (
        rows.join(summary, [key, *names], "left")
        .withColumn(out, F.greatest("_in_block", "_before"))
        .drop(*names, "_value", "_in_block", "_before")
    )
