"""Order-independent document fingerprints that can be updated in place.

Each paragraph is hashed to 124 bits, and a document's fingerprint counts, for
each bit, the paragraphs that have it, modulo 2^30.  Sums don't depend on order,
and a paragraph is inserted or deleted by adding or subtracting its vector.
Read as +1 and -1, the bits of different paragraphs are independent, so the
distance of two fingerprints estimates how many paragraphs two documents share.

A fingerprint is an array of 63 longs: 62 with two counters each, one guard bit
apart, and the number of paragraphs.  The sums are plain aggregates, combined
before the shuffle, and everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 2
LANE_BITS = 31
_ONES = 1 | 1 << LANE_BITS
_MODULUS = 1 << (LANE_BITS - 1)
_GUARDS = _ONES * _MODULUS
_COUNTERS = _GUARDS - _ONES


def paragraphs(text: Column) -> Column:
    """The lines of a text that are not blank; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: F.trim(p) != "")


def fingerprints(texts: DataFrame, text_col: str = "text", out: str = "fingerprint") -> DataFrame:
    """``texts`` with the fingerprint in place of the text, one row per distinct key.

    All columns but the text make up the key; rows with equal keys are one
    document of several parts.  A null or blank text adds nothing, so that of a
    blank document is all zero.
    """
    keys = [c for c in texts.columns if c not in (text_col, out)]
    parts = texts.select(F.struct(*keys).alias("key"), F.explode_outer(paragraphs(F.col(text_col))).alias("part"))
    hashed = parts.select(
        "key",
        F.col("part").isNotNull().cast("long").alias("one"),
        *[F.when(F.col("part").isNotNull(), F.xxhash64("part", F.lit(k))).otherwise(0).alias(f"h{k}") for k in range(HASHES)],
    )
    counted = [
        F.sum(F.shiftrightunsigned(f"h{k}", shift).bitwiseAND(F.lit(_ONES))).bitwiseAND(F.lit(_COUNTERS))
        for k in range(HASHES)
        for shift in range(LANE_BITS)
    ]
    return hashed.groupBy("key").agg(F.array(*counted, F.sum("one")).alias(out)).select("key.*", out)


def add(a: Column, b: Column) -> Column:
    """The fingerprint of all paragraphs of both."""
    return _with_size(F.zip_with(_counters(a), _counters(b), lambda x, y: (x + y).bitwiseAND(F.lit(_COUNTERS))), _size(a) + _size(b))


def subtract(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` once the paragraphs of ``b`` are deleted from it."""
    return _with_size(
        F.zip_with(_counters(a), _counters(b), lambda x, y: (x.bitwiseOR(F.lit(_GUARDS)) - y).bitwiseAND(F.lit(_COUNTERS))),
        _size(a) - _size(b),
    )


def _counters(v: Column) -> Column:
    return F.slice(v, 1, HASHES * LANE_BITS)


def _size(v: Column) -> Column:
    return F.element_at(v, -1)


def _with_size(counters: Column, size: Column) -> Column:
    return F.concat(counters, F.array(size))


def _square(counters: Column, size: Column) -> Column:
    """The squared length of the +1/-1 vector: twice each counter less the number of paragraphs.

    ``size`` is evaluated for every counter, so it should be a plain lookup.
    """

    def lane(x: Column, at: int) -> Column:
        value = 2 * F.shiftright(x, at).bitwiseAND(F.lit(_MODULUS - 1)) - size
        # The remainder nearest to zero.
        value = (F.pmod(value + _MODULUS, F.lit(2 * _MODULUS)) - _MODULUS).cast("double")
        return value * value

    return F.aggregate(counters, F.lit(0.0), lambda total, x: total + lane(x, 0) + lane(x, LANE_BITS))


def likeness(a: Column, b: Column) -> Column:
    """An estimate, from 0 to 1, of the share of paragraphs two documents have in
    common; 1 for equal fingerprints.  The error is about an eighth."""
    whole = _square(_counters(a), _size(a)) + _square(_counters(b), _size(b))
    apart = _square(_counters(subtract(a, b)), _size(a) - _size(b)) / F.greatest(whole, F.lit(1.0))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - apart))


def to_text(v: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits."""
    return F.lower(F.array_join(F.transform(v, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
