"""Column expressions: exact decimal means, strict text parsing, hash draws, UTC days.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwave.schemas import AMOUNT_TYPE, AVERAGE_TYPE, TOTAL_TYPE

MS_PER_DAY = 86_400_000

# A plain, optionally signed integer.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A plain, optionally signed decimal number: digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def twice_rounded_mean(amount: Column) -> Column:
    """Mean of decimal(10,2) amounts, rounded half up to 6 places and then to 2.

    Rounding twice is the report's rule (1.00 and 1.01 give 1.01). The mean is
    taken from the exact sum: Spark's ``avg`` works in floating point for
    amounts of this type and can miss a tie.
    """
    return mean_from_parts(F.sum(amount), F.count(amount))


def mean_from_parts(total: Column, count: Column) -> Column:
    """The same twice-rounded mean, computed from a stored sum and count.

    The decimal sum is divided by the count at high precision, so batch and
    incremental reports give exactly the same value.
    """
    quotient = total.cast(TOTAL_TYPE) / count.cast("decimal(20,0)")
    six = F.when(count > 0, quotient.cast("decimal(14,6)"))
    return F.round(six, 2).cast(AVERAGE_TYPE)


def strict_long(text: Column) -> Column:
    """A plain optionally signed integer within 64 bits, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def strict_decimal(text: Column) -> Column:
    """A plain decimal number rounded half up to cents; null beyond decimal(10,2) or if not a number."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(AMOUNT_TYPE))


def cents(amount: Column) -> Column:
    """Unscaled value of a decimal(10,2) amount, as a long."""
    return (amount * 100).cast("bigint")


def day_of(epoch_ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time, independent of the session time zone."""
    days = (epoch_ms - F.pmod(epoch_ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def hash_draw(seed: int, tag: str, *keys: Column) -> Column:
    """A non-negative pseudo-random long drawn from the seed, a tag and row keys.

    The draw depends only on its inputs, never on partitioning or row order,
    so generated tables are reproducible on any cluster.
    """
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), *keys), F.lit(9_223_372_036_854_775_807))
