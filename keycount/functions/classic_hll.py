"""Classic HyperLogLog (Flajolet et al., 2007) as Spark column expressions.

Geometry: ``p`` index bits give ``m = 2^p`` registers, and ``R`` rank bits bound their values.  A key's
32-bit hash ``H`` (see :func:`keycount.functions.hashing.hash32`) gives

* ``idx  = H mod 2^p``                        (the lowest ``p`` bits)
* ``w    = floor(H / 2^p) mod 2^R``           (the next ``R`` bits)
* ``rank = 1 + trailing zero bits of w``, or ``R + 1`` when ``w = 0``.

``p = 14`` and ``R = 15`` unless a function is told otherwise.  With 15 rank bits estimates end near
``m * 2^15``; all ``32 - p`` bits use the whole hash.

A register holds the largest rank of its keys (0 when empty).  The raw estimate is
``E = alpha * m^2 / sum(2^-register)`` with ``alpha = 0.7213 / (1 + 1.079 / m)``, or 0.673, 0.697 and 0.709
for 16, 32 and 64 registers; the corrected estimate applies the small-range (linear counting) and
large-range corrections of the paper.

The sum of ``2^-register`` is taken in integers (scaled by ``2^48``, with a second integer for
ranks above 48), so it does not depend on the order Spark adds rows in.  Ranks above 96 add as much
as 96, so a sum is never 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INDEX_BITS = 14
REGISTERS = 1 << INDEX_BITS  # m = 16384
RANK_BITS = 15
HASH_BITS = 32
TWO_POW_32 = float(1 << 32)

_SCALE_BITS = 48  # exact part: each register adds 2^(48 - rank)
_LOW_BITS = 96  # tail part: ranks above 48 add 2^(96 - rank) to a second integer


def check_widths(index_bits: int, rank_bits: int) -> None:
    if not 4 <= index_bits <= 16 or not 1 <= rank_bits <= HASH_BITS - index_bits:
        raise ValueError(f"index bits must lie in 4..16 and rank bits in 1..{HASH_BITS} less index bits, "
                         f"got {index_bits} and {rank_bits}")


def alpha(registers: Column) -> Column:
    """The bias constant for a number of registers."""
    return (
        F.when(registers == 16, 0.673).when(registers == 32, 0.697).when(registers == 64, 0.709)
        .otherwise(F.lit(0.7213) / (F.lit(1.0) + F.lit(1.079) / registers))
    )


def register_index(h: Column, index_bits: int = INDEX_BITS) -> Column:
    """Lowest ``index_bits`` bits of the hash."""
    return h.bitwiseAND(F.lit((1 << index_bits) - 1)).cast("int")


def register_rank(h: Column, index_bits: int = INDEX_BITS, rank_bits: int = RANK_BITS) -> Column:
    """1 + trailing zeros of the next ``rank_bits`` bits; ``rank_bits + 1`` when they are all 0."""
    w = F.shiftright(h, index_bits).bitwiseAND(F.lit((1 << rank_bits) - 1))
    return (trailing_zeros(w.bitwiseOR(F.lit(1 << rank_bits))) + F.lit(1)).cast("int")


def trailing_zeros(w: Column) -> Column:
    """Zero bits below the lowest set bit of a number above 0."""
    return F.bit_count(w.bitwiseAND(-w) - F.lit(1))


def _power_of_two(bits: Column) -> Column:
    """``2^bits`` as a bigint, for ``0 <= bits <= 62``."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bits.cast("int"))


def inverse_power_sums(rank: Column) -> list[Column]:
    """Aggregates giving (high, low) integer sums of ``2^-rank`` over non-empty registers."""
    high = F.sum(
        F.when(rank <= _SCALE_BITS, _power_of_two(F.lit(_SCALE_BITS) - rank)).otherwise(F.lit(0).cast("bigint"))
    )
    low = F.sum(
        F.when(rank > _SCALE_BITS, _power_of_two(F.lit(_LOW_BITS) - F.least(rank, F.lit(_LOW_BITS))))
        .otherwise(F.lit(0).cast("bigint"))
    )
    return [high, low]


def raw_estimate(empty: Column, high: Column, low: Column, registers: Column | None = None) -> Column:
    """``E`` from the empty-register count and the two integer sums (double)."""
    m = F.lit(REGISTERS) if registers is None else registers
    total_high = high.cast("double") + empty.cast("double") * F.lit(float(1 << _SCALE_BITS))
    inverse_sum = total_high + low.cast("double") / F.lit(float(1 << _SCALE_BITS))
    return alpha(m) * m * m * F.lit(float(1 << _SCALE_BITS)) / inverse_sum


def corrected_estimate(estimate: Column, empty: Column, registers: Column | None = None) -> Column:
    """Small- and large-range corrections, in real arithmetic (double)."""
    m = (F.lit(REGISTERS) if registers is None else registers).cast("double")
    small = m * F.log(m / empty.cast("double"))
    large = F.when(estimate >= F.lit(TWO_POW_32), F.lit(None).cast("double")).otherwise(
        F.lit(-TWO_POW_32) * F.log(F.lit(1.0) - estimate / F.lit(TWO_POW_32))
    )
    return (
        F.when((estimate < F.lit(2.5) * m) & (empty > 0), small)
        .when(estimate > F.lit(TWO_POW_32 / 30.0), large)
        .otherwise(estimate)
    )


def floor_long(x: Column) -> Column:
    return F.floor(x).cast("bigint")
