"""Column expressions and small DataFrame helpers shared by the operators."""

from stockwave.functions.columns import (
    cents,
    day_of,
    hash_draw,
    mean_from_parts,
    strict_decimal,
    strict_long,
    twice_rounded_mean,
)
from stockwave.functions.frames import expand_counts, prior_max, require_columns
