"""Key hashes that brokers' clients use to choose a partition.

Both are column expressions over the key bytes, so they run inside
whole-stage code generation with no Python in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# MurmurHash2 constants of the Java producer's default partitioner.
MURMUR2_SEED = 0x9747B28C
MURMUR2_M = 0x5BD1E995
MASK32 = 0xFFFFFFFF


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def crc32_hash(key: Column | str) -> Column:
    """Unsigned CRC-32 (IEEE 802.3, as zlib computes it) of the key bytes."""
    return F.crc32(_c(key))


def crc32_partition(key: Column | str, partitions: int | Column) -> Column:
    """Partition of a keyed record: CRC-32 of the key mod the partition count."""
    n = partitions if isinstance(partitions, Column) else F.lit(partitions)
    return F.pmod(crc32_hash(key), n.cast("bigint")).cast("int")


def _mul(a: Column, b: int) -> Column:
    # a < 2**32 and b < 2**31, so the product fits a BIGINT.
    return (a * F.lit(b)).bitwiseAND(F.lit(MASK32))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _mix_word(k: Column) -> Column:
    return _let(_mul(k, MURMUR2_M), lambda a: _mul(a.bitwiseXOR(F.shiftright(a, 24)), MURMUR2_M))


def _swap32(x: Column) -> Column:
    """Reverse the four bytes of a 32-bit value (big-endian hex to little-endian word)."""
    return (F.shiftleft(x.bitwiseAND(F.lit(0xFF)), 24)
            .bitwiseOR(F.shiftleft(x.bitwiseAND(F.lit(0xFF00)), 8))
            .bitwiseOR(F.shiftright(x, 8).bitwiseAND(F.lit(0xFF00)))
            .bitwiseOR(F.shiftright(x, 24).bitwiseAND(F.lit(0xFF))))


def murmur2_unsigned(key: Column | str) -> Column:
    """32-bit MurmurHash2 of the key bytes (seed 0x9747b28c), as 0..2**32-1.

    Each 4-byte block is read with one hex conversion; intermediate values
    are bound as lambda variables so no part of the expression is repeated.
    """
    b = _c(key)
    hx = F.hex(b)
    n = F.octet_length(b)
    nblocks = F.floor(n / 4).cast("int")
    blocks = F.filter(F.sequence(F.lit(0), nblocks), lambda i: i < nblocks)
    words = F.transform(blocks, lambda i: _mix_word(
        _swap32(F.conv(F.substring(hx, i * 8 + 1, 8), 16, 10).cast("bigint"))))
    h0 = F.lit(MURMUR2_SEED).cast("bigint").bitwiseXOR(n.cast("bigint"))
    # The 0-3 trailing bytes, as a little-endian value.
    tail_hex = F.substring(hx, nblocks * 8 + 1, 6)
    tail_be = F.when(F.length(tail_hex) > 0, F.conv(tail_hex, 16, 10).cast("bigint"))
    rem = n % 4
    tail = (F.when(rem == 1, tail_be)
            .when(rem == 2, F.shiftright(_swap32(tail_be), 16))
            .when(rem == 3, F.shiftright(_swap32(tail_be), 8)))

    def finish(h: Column) -> Column:
        with_tail = F.when(rem > 0, _mul(h.bitwiseXOR(tail), MURMUR2_M)).otherwise(h)
        return _let(with_tail, lambda x: _let(_mul(x.bitwiseXOR(F.shiftright(x, 13)), MURMUR2_M),
                                              lambda y: y.bitwiseXOR(F.shiftright(y, 15))))

    h = F.aggregate(words, h0, lambda acc, k: _mul(acc, MURMUR2_M).bitwiseXOR(k), finish)
    return F.when(b.isNotNull(), h)


def murmur2_signed(key: Column | str) -> Column:
    """MurmurHash2 of the key bytes as a signed 32-bit integer."""
    return _let(murmur2_unsigned(key), lambda h: F.when(h >= F.lit(2**31), h - F.lit(2**32)).otherwise(h)).cast("int")


def murmur2_partition(key: Column | str, partitions: int) -> Column:
    """The Java client's rule: (murmur2 AND 0x7fffffff) mod n."""
    return F.pmod(murmur2_unsigned(key).bitwiseAND(F.lit(0x7FFFFFFF)), F.lit(partitions)).cast("int")
