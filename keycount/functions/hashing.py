"""Hashes of key text.

``hash32`` is portable: the first eight hex digits of the MD5 of the UTF-8 text, read as an
unsigned 32-bit integer.  Any engine with MD5 can reproduce it, which makes generated tables and
classic HyperLogLog registers checkable outside Spark.  It is computed in the JVM by ``md5`` and
``conv``, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(1 << 32)


def hash32(text: Column) -> Column:
    """Unsigned 32-bit hash (as bigint) of a string column; null stays null."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_text(seed: Column, label: str, i: Column) -> Column:
    """The string ``"<seed>:<label>:<i>"`` whose hash drives a seeded generator."""
    return F.concat_ws(":", seed.cast("string"), F.lit(label), i.cast("string"))


def unit_draw(seed: Column, label: str, i: Column) -> Column:
    """A uniform draw in [0, 1): ``hash32(seed:label:i) / 2^32``.

    Unlike ``rand(seed)``, the draw depends only on the row number, never on partitioning.
    """
    return hash32(seeded_text(seed, label, i)) / F.lit(TWO_POW_32)
