"""Find credentials in texts, and tell live ones from examples by how many owners share them.

Everything is a DataFrame expression. Patterns give candidates with their
positions; the hashes of the candidates are counted by repository and owner
over the whole corpus. A value copied by many owners is an example from some
manual, one that stays with its owner looks live.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwave.plans.storage import Rounds

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Kinds of candidates in the order of the report: pattern, group that holds the value, least length of the value.
KINDS = {
    "assign": (ASSIGNED, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    # Any other long mix of letters and digits; reported only where it looks live.
    "mixed": (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+", 0, 20),
}
BASE = ["assign", "access", "hex"]
SPAN = "struct<start:int,kind:int,end:int,value:string>"
#: Lengths are summed over pieces of this many matches, so that the place of each takes few additions.
PIECE = 256


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda seen, x: seen + x)


def given(value: Column, result: Callable[[Column], Column]) -> Column:
    """The result for a value that is computed once, however often the result reads it."""
    return F.transform(F.array(value), result)[0]


def located(text: Column, kind: str) -> Column:
    """Matches of a kind, leftmost first and without overlap, as an array of SPAN; positions count code points.

    The text between matches gives their positions, since Spark has no
    function that reports them.
    """
    pattern, group, least = KINDS[kind]
    number = list(KINDS).index(kind)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.char_length)
    value = (lambda m: F.regexp_extract(m, pattern, group)) if group else (lambda m: m)

    def span(item: Column, before: Column) -> Column:
        start = before + item["gap"]
        end = start + F.char_length(item["match"])
        return F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), value(item["match"]).alias("value"))

    def placed(items: Column, lengths: Column) -> Column:
        pieces = F.sequence(F.lit(0), F.floor(F.size(lengths) / PIECE).cast("int"))
        sums = F.transform(pieces, lambda p: total(F.slice(lengths, p * PIECE + 1, PIECE)))
        before = lambda done, i: total(F.slice(done, 1, F.floor(i / PIECE).cast("int"))) + total(F.slice(lengths, i - i % PIECE + 1, i % PIECE))
        return given(sums, lambda done: F.transform(items, lambda item, i: span(item, before(done, i))))

    items = F.zip_with(matches, F.slice(between, 1, F.size(matches)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    lengths = lambda items: F.transform(items, lambda item: item["gap"] + F.char_length(item["match"]))
    spans = given(items, lambda items: given(lengths(items), lambda known: placed(items, known)))
    nothing = F.array().cast(f"array<{SPAN}>")
    # The test runs first, so that texts without a match are read once and nothing is built for them.
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: F.char_length(s["value"]) >= least)).otherwise(nothing)


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, in order, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_secrets(
    spark: SparkSession, docs: DataFrame, repository: Column | None = None, owner: Column | None = None, most_owners: int = 2
) -> DataFrame:
    """Spans of credentials in every whole text: doc_id, base, live, all (arrays of start, kind, end).

    ``docs`` needs doc_id and text, and the columns that name the
    ``repository`` (default: the document itself) and the ``owner`` (default:
    its source) of a text; null is an owner like any other. ``base`` holds the
    spans of the kinds in BASE. ``live`` holds those of any kind whose value
    at most ``most_owners`` owners have and that does not occur in many times
    more repositories than owners. ``all`` is the base with the live ones of
    the other kinds that do not touch it. Null and empty texts have no spans;
    each row gives one row, whatever its id. Values are kept as hashes only.
    """
    rounds = Rounds(spark, "secrets")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    every = F.array_sort(F.concat(*[located(text, kind) for kind in KINDS]))
    hashed = F.transform(
        every, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), F.xxhash64(s["value"]).alias("mark"))
    )
    found = rounds.save(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.xxhash64(F.lit("repository"), repository if repository is not None else F.col("doc_id")).alias("repository"),
            F.xxhash64(F.lit("owner"), owner if owner is not None else F.col("source")).alias("owner"),
            hashed.alias("spans"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    # Counted per value and owner first, so a value that is everywhere reaches the last step as one row per owner.
    values = found.select("row", "repository", "owner", F.explode("spans").alias("span")).withColumn("mark", F.col("span")["mark"])
    once = values.groupBy("mark", "owner", "repository").agg(F.lit(1).alias("one"))
    owners = (
        once.groupBy("mark", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("mark").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    live = rounds.save(
        owners.where((F.col("owners") <= most_owners) & (F.col("repositories") <= 10 * F.col("owners"))).select("mark")
    )
    # A span of another kind counts only if no base span of its text reaches into it from either side.
    start, end, is_base = F.col("span")["start"], F.col("span")["end"], F.col("span")["kind"] < len(BASE)
    before = Window.partitionBy("row").orderBy(start, F.col("span")["kind"]).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy(start.desc(), F.col("span")["kind"].desc()).rowsBetween(Window.unboundedPreceding, -1)
    touched = (F.max(F.when(is_base, end)).over(before) > start) | (F.min(F.when(is_base, start)).over(after) < end)
    owned = (
        values.join(live.withColumn("is_live", F.lit(True)), "mark", "left")
        .withColumn("other", ~is_base & ~F.coalesce(touched, F.lit(False)))
        .where("is_live").groupBy(F.col("row").alias("of"))
        .agg(
            F.array_sort(F.collect_list("span")).alias("live"),
            F.collect_list(F.when(F.col("other"), F.col("span"))).alias("others"),
        )
    )
    nothing = F.filter("spans", lambda s: F.lit(False))
    base = F.filter("spans", lambda s: s["kind"] < len(BASE))
    return (
        found.join(owned, F.col("row") == F.col("of"), "left")
        .select("doc_id", base.alias("base"), F.coalesce("live", nothing).alias("live"), F.coalesce("others", nothing).alias("others"))
        .select("doc_id", "base", "live", F.array_sort(F.concat("base", "others")).alias("all"))
    )
