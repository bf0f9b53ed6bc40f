"""Data-quality checks of readings, positions and retweet edges.

Repeated rows are handled by counting each group of copies with a grouped
aggregate (combined map-side) and, where rows must come back out, expanding
the counts with :func:`expand_counts`, which spreads a large group of copies
over many tasks. No window is partitioned by a group of copies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwave.functions.frames import busy_keys, expand_counts, spread_join

READING_COLUMNS = ["positionId", "amount", "eventTime"]
EDGE_COLUMNS = ["USER_ID", "SUBSCRIBER_ID", "MESSAGE_ID"]


def _known_ids(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias(alias)).distinct()


def validate_readings(amounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Every reading with the first problem found, or null if it passes.

    Checks in order: null_position, null_time, null_amount, unknown_position,
    repeat. Of each group of identical rows with no earlier problem exactly one
    copy passes; the others are 'repeat'. Negative, zero, huge and late amounts
    pass, as do different amounts at the same time.
    """
    known = _known_ids(positions, "positionId", "positionId").withColumn("_known", F.lit(True))
    distinct = amounts.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    flagged = spread_join(distinct, known, "positionId", "left", busy_keys(amounts, ["positionId"]))
    problem = (
        F.when(F.col("positionId").isNull(), "null_position")
        .when(F.col("eventTime").isNull(), "null_time")
        .when(F.col("amount").isNull(), "null_amount")
        .when(F.col("_known").isNull(), "unknown_position")
    )
    counted = flagged.select(*READING_COLUMNS, problem.alias("problem"), "_n")
    failing = counted.where(F.col("problem").isNotNull())
    clean = counted.where(F.col("problem").isNull())
    first_copies = clean.select(*READING_COLUMNS, "problem")
    repeats = clean.where(F.col("_n") > 1).select(
        *READING_COLUMNS, F.lit("repeat").alias("problem"), (F.col("_n") - 1).alias("_n")
    )
    return first_copies.unionByName(expand_counts(failing.unionByName(repeats), "_n"))


def dedupe_readings(amounts: DataFrame) -> DataFrame:
    """One row per distinct reading; nulls compare equal, nothing else is filtered."""
    return amounts.select(*READING_COLUMNS).distinct()


def orphan_readings(amounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Readings, as stored, whose known positionId has no positions row."""
    ids = _known_ids(positions, "positionId", "positionId")
    known = amounts.where(F.col("positionId").isNotNull())
    busy = busy_keys(known, ["positionId"])
    orphans = spread_join(known, ids, "positionId", "left_anti", busy, deal_by=F.monotonically_increasing_id())
    return orphans.select(*READING_COLUMNS)


def positions_without_readings(positions: DataFrame, amounts: DataFrame) -> DataFrame:
    """Positions rows, as stored, whose positionId was never read (any reading counts)."""
    read = _known_ids(amounts, "positionId", "positionId")
    return (
        positions.where(F.col("positionId").isNotNull())
        .join(read, "positionId", "left_anti")
        .select("positionId", "warehouse", "product", "eventTime")
    )


def duplicate_position_ids(positions: DataFrame) -> DataFrame:
    """Position ids registered more than once, with row and distinct-warehouse counts."""
    per_warehouse = (
        positions.where(F.col("positionId").isNotNull())
        .groupBy("positionId", "warehouse")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_warehouse.groupBy("positionId")
        .agg(F.sum("_rows").alias("rows"), F.count("warehouse").alias("warehouses"))
        .where(F.col("rows") > 1)
    )


# The checks of retweet_reference_check, in report order.
def retweet_reference_check(retweets: DataFrame, users: DataFrame, messages: DataFrame) -> DataFrame:
    """Number of retweet rows failing each reference or shape check; all eight checks always listed.

    References are checked on row counts per id, combined before they are
    shuffled, so no busy user's or message's rows meet in one task.
    """
    u, s, m = F.col("USER_ID"), F.col("SUBSCRIBER_ID"), F.col("MESSAGE_ID")
    n = F.col("_n")

    def total(rows):
        return F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")

    def unknown(check, column, table, id_column):
        counts = retweets.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        missing = counts.join(_known_ids(table, id_column, column), column, "left_anti")
        return missing.agg(total(n).alias("rows")).select(F.lit(check).alias("check"), "rows")

    shapes = {
        "null_user": F.when(u.isNull(), n),
        "null_subscriber": F.when(s.isNull(), n),
        "null_message": F.when(m.isNull(), n),
        "self_retweet": F.when(u == s, n),
        "repeat": n - 1,
    }
    edges = retweets.groupBy(*EDGE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    pairs = ", ".join(f"'{c}', `{c}`" for c in shapes)
    return (
        edges.agg(*[total(rows).alias(check) for check, rows in shapes.items()])
        .select(F.expr(f"stack({len(shapes)}, {pairs}) AS (check, rows)"))
        .union(unknown("unknown_user", "USER_ID", users, "USER_ID"))
        .union(unknown("unknown_subscriber", "SUBSCRIBER_ID", users, "USER_ID"))
        .union(unknown("unknown_message", "MESSAGE_ID", messages, "MESSAGE_ID"))
    )


# Expected results as DuckDB SQL over views named after the tables.
VALIDATE_READINGS_SQL = """
WITH f AS (
  SELECT a.positionId, a.amount, a.eventTime,
         CASE WHEN a.positionId IS NULL THEN 'null_position'
              WHEN a.eventTime IS NULL THEN 'null_time'
              WHEN a.amount IS NULL THEN 'null_amount'
              WHEN a.positionId NOT IN (SELECT positionId FROM positions WHERE positionId IS NOT NULL)
                THEN 'unknown_position' END AS p
  FROM amounts a),
r AS (
  SELECT *, row_number() OVER (PARTITION BY positionId, amount, eventTime, p) AS rn FROM f)
SELECT positionId, amount, eventTime,
       CASE WHEN p IS NOT NULL THEN p WHEN rn > 1 THEN 'repeat' END AS problem
FROM r
"""

DEDUPE_READINGS_SQL = """
SELECT DISTINCT positionId, amount, eventTime FROM amounts
"""

ORPHAN_READINGS_SQL = """
SELECT positionId, amount, eventTime FROM amounts a
WHERE positionId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM positions p WHERE p.positionId = a.positionId)
"""

POSITIONS_WITHOUT_READINGS_SQL = """
SELECT positionId, warehouse, product, eventTime FROM positions p
WHERE positionId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM amounts a WHERE a.positionId = p.positionId)
"""

DUPLICATE_POSITION_IDS_SQL = """
SELECT positionId, count(*) AS rows, count(DISTINCT warehouse) AS warehouses
FROM positions WHERE positionId IS NOT NULL
GROUP BY positionId HAVING count(*) > 1
"""

RETWEET_REFERENCE_CHECK_SQL = """
WITH e AS (
  SELECT r.*,
         r.USER_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.USER_ID = r.USER_ID) AS uu,
         r.SUBSCRIBER_ID IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM users u WHERE u.USER_ID = r.SUBSCRIBER_ID) AS us,
         r.MESSAGE_ID IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM messages m WHERE m.MESSAGE_ID = r.MESSAGE_ID) AS um
  FROM retweets r),
c AS (
  SELECT CAST(count(*) FILTER (WHERE USER_ID IS NULL) AS BIGINT) AS null_user,
         CAST(count(*) FILTER (WHERE SUBSCRIBER_ID IS NULL) AS BIGINT) AS null_subscriber,
         CAST(count(*) FILTER (WHERE MESSAGE_ID IS NULL) AS BIGINT) AS null_message,
         CAST(count(*) FILTER (WHERE uu) AS BIGINT) AS unknown_user,
         CAST(count(*) FILTER (WHERE us) AS BIGINT) AS unknown_subscriber,
         CAST(count(*) FILTER (WHERE um) AS BIGINT) AS unknown_message,
         CAST(count(*) FILTER (WHERE USER_ID = SUBSCRIBER_ID) AS BIGINT) AS self_retweet,
         CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT USER_ID, SUBSCRIBER_ID, MESSAGE_ID
                                                FROM retweets)) AS BIGINT) AS "repeat"
  FROM e)
SELECT 'null_user' AS "check", null_user AS rows FROM c
UNION ALL SELECT 'null_subscriber', null_subscriber FROM c
UNION ALL SELECT 'null_message', null_message FROM c
UNION ALL SELECT 'unknown_user', unknown_user FROM c
UNION ALL SELECT 'unknown_subscriber', unknown_subscriber FROM c
UNION ALL SELECT 'unknown_message', unknown_message FROM c
UNION ALL SELECT 'self_retweet', self_retweet FROM c
UNION ALL SELECT 'repeat', "repeat" FROM c
"""
