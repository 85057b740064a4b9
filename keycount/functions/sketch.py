"""HLL++ sketch expressions over Spark's built-in DataSketches functions.

``hll_sketch_agg`` skips the empty string, so keys are fed through a one-to-one escape: ``''``
becomes a single NUL character, a key that already starts with NUL gets one more NUL in front, and
every other key is fed unchanged (no copy).  So ``''`` is counted, distinct keys stay distinct,
and null stays null and is skipped.  Every sketch in this package uses the same encoding, so
sketches built by different jobs merge without counting a key twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PRECISION = 4
MAX_PRECISION = 21
DEFAULT_PRECISION = 12


def check_precision(precision: int) -> int:
    if not isinstance(precision, int) or not MIN_PRECISION <= precision <= MAX_PRECISION:
        raise ValueError(
            f"sketch precision must be an integer in {MIN_PRECISION}..{MAX_PRECISION}, got {precision!r}"
        )
    return precision


_NUL = "\u0000"


def sketch_key(key: Column) -> Column:
    """The encoded key fed to sketches (null stays null); see the module notes."""
    text = key.cast("string")
    return (
        F.when(text == F.lit(""), F.lit(_NUL))
        .when(text.startswith(_NUL), F.concat(F.lit(_NUL), text))
        .otherwise(text)
    )


def sketch_of(key: Column, precision: int = DEFAULT_PRECISION) -> Column:
    """Aggregate: a binary HLL sketch of the non-null keys at ``precision`` (lgConfigK)."""
    return F.hll_sketch_agg(sketch_key(key), check_precision(precision))


def sketch_estimate(sketch: Column) -> Column:
    """Distinct estimate of a sketch column; a null (empty) sketch gives 0."""
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0).cast("bigint"))


def estimate_of(key: Column, precision: int = DEFAULT_PRECISION) -> Column:
    """Aggregate: distinct estimate from one sketch per group."""
    return sketch_estimate(sketch_of(key, precision))


def union_of(sketch: Column, allow_different_precision: bool = False) -> Column:
    """Aggregate: union of sketches down the rows of a group."""
    return F.hll_union_agg(sketch, allow_different_precision)


def union_pair(left: Column, right: Column, allow_different_precision: bool = False) -> Column:
    """Union of two sketch columns of the same row (for example this week's and last week's)."""
    return F.hll_union(left, right, allow_different_precision)
