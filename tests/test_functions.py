"""Column functions: key hashes, strict JSON, error classes, text and line splitting."""

import zlib

import pytest
from pyspark.sql import functions as F

from topiclake.functions import hashing as H
from topiclake.functions import jsonval as J
from topiclake.schemas import SHOP_ORDER

# Published partition vectors: key, CRC-32, partition of 3, signed murmur2, partition of 3.
VECTORS = [
    ("eabara", 2989471122, 0, 1308830601, 0),
    ("jsmith", 548380009, 1, -96920542, 1),
    ("sgarcia", 4100122777, 1, -750999281, 0),
    ("jbernard", 640781442, 0, 1610691013, 1),
    ("htanaka", 1065619027, 1, -708606371, 0),
    ("awalther", 3420386811, 0, -437585039, 0),
    ("0", 4108050209, 2, 971027396, 2),
    ("1", 2212294583, 2, -1993445489, 0),
    ("2", 450215437, 1, 648968168, 2),
    ("é", 235179326, 2, 186971271, 0),
]


def test_partition_vectors(spark):
    df = spark.createDataFrame([(bytearray(k.encode()),) for k, *_ in VECTORS], "k binary")
    got = df.select(H.crc32_hash("k"), H.crc32_partition("k", 3), H.murmur2_signed("k"),
                    H.murmur2_partition("k", 3)).collect()
    assert [tuple(r) for r in got] == [v[1:] for v in VECTORS]


def _murmur2(data: bytes) -> int:
    """Plain Python MurmurHash2 as the Java producer computes it."""
    m, mask = 0x5BD1E995, 0xFFFFFFFF
    h = (0x9747B28C ^ len(data)) & mask
    n4 = len(data) // 4
    for i in range(n4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * m) & mask
        k ^= k >> 24
        k = (k * m) & mask
        h = ((h * m) & mask) ^ k
    rest = data[4 * n4:]
    if len(rest) >= 3:
        h ^= rest[2] << 16
    if len(rest) >= 2:
        h ^= rest[1] << 8
    if len(rest) >= 1:
        h ^= rest[0]
        h = (h * m) & mask
    h ^= h >> 13
    h = (h * m) & mask
    h ^= h >> 15
    return h - (1 << 32) if h >= 1 << 31 else h


@pytest.mark.parametrize("text,kind", [
    ('{"a":1}', "OBJECT"), (' {"a":1} ', "OBJECT"), ('\t{"a":1}\n', "OBJECT"), ("[1,2]", "ARRAY"),
    ('"s"', "STRING"), ("12", "BIGINT"), ('{"a":1} x', None), ('{"a":1}]', None), ('{"a":1}{"b":2}', None),
    ('{"a":1}] [{"b":2}', None), ("1,2]", None), ("[1,2]]", None), ("", None), (" ", None), ('{"a":', None),
    ("{'a':1}", None), ('{"a":NaN}', None), (None, None),
])
def test_json_value_accepts_exactly_one_value(spark, text, kind):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(J.variant_type(J.json_value(F.col("t")))).first()[0]
    assert (got.split("<")[0] if got else None) == kind


def test_a_text_cannot_end_its_own_value_early(spark):
    # Made-up texts that close the array in which the parser wraps them.
    texts = ['{"a":1},"end-of-value-7f3a"] junk', '{"a":1},"0"]', '{"a":1}]']
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert rows.where(J.json_value(F.col("t")).isNotNull()).isEmpty()


def test_repeated_member_keeps_last_value(spark):
    df = spark.createDataFrame([('{"user":"a","user":"b"}',)], "t string")
    assert df.select(J.member_string(J.json_object(F.col("t")), "user")).first()[0] == "b"


def test_member_types_are_strict(spark):
    df = spark.createDataFrame([('{"s":"x","i":3,"f":1.0,"n":null,"t":"2","o":{"a":1}}',)], "t string")
    o = J.json_object(F.col("t"))
    r = df.select(J.member_string(o, "s"), J.member_string(o, "i"), J.member_integer(o, "i"),
                  J.member_integer(o, "f"), J.member_integer(o, "t"), J.member_string(o, "n"),
                  J.member_string(o, "missing"), J.member_text(o, "i"), J.member_text(o, "s")).first()
    assert tuple(r) == ("x", None, 3, None, None, None, None, "3", "x")


def test_error_classes(spark):
    # Made-up record values, one per error class.
    values = [None, b"\xffa", b"{bad", b"", b'{"quantity":"2"}', b'{"quantity":2,"other":[1]}', b"[1]",
              b'{"quantity":null}']
    df = spark.createDataFrame([(bytearray(v) if v is not None else None,) for v in values], "v binary")
    got = [r[0] for r in df.select(J.error_class("v", SHOP_ORDER)).collect()]
    assert got == ["null_value", "invalid_utf8", "malformed_json", "malformed_json", "schema_mismatch", None,
                   "malformed_json", None]
