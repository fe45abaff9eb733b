"""Catalog listings, the exported catalog, key hashes and compressed copies, against plain Python."""

import json
import os
import zlib

import pytest

from tests.brute import json_value, load
from tests.helpers import rows_of, spark_rows
from topiclake.operators import catalogs as C
from topiclake.plans import log_reports, services


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_users_are_listed_as_given(spark, folder):
    text = lambda v: v if isinstance(v, str) else None
    want = []
    for s in load(folder, "catalog_snapshots"):
        ok, listed = json_value(s["body"])
        if s["service"] == "user-service" and s["status"] == 200 and ok and isinstance(listed, list):
            want += [(s["snapshot_id"], s["fetched_at"], pos, text(e.get("id")), text(e.get("name")))
                     for pos, e in enumerate(listed) if isinstance(e, dict)]
    assert spark_rows(services.catalog_users(spark, folder)) == rows_of(want) and want


def test_export_holds_the_current_products_in_order(spark, folder):
    found = [r.asDict() for r in services.product_catalog_upsert(spark, folder).where("not deleted").collect()]

    def place(row):
        try:
            return 0, int(row["id"]), row["id"]
        except ValueError:
            return 1, 0, row["id"]
    want = [{k: r[k] for k in ("id", "name", "price")} for r in sorted(found, key=place)]
    [body] = services.catalog_export(spark, folder).collect()
    assert json.loads(body.body) == want and want


def test_merging_snapshots_again_changes_nothing(spark, folder, tmp_path):
    rows, valid, _ = C.product_rows(spark.read.parquet(f"{folder}/catalog_snapshots.parquet"))
    table = C.CatalogTable(spark, str(tmp_path), ["name", "price"])
    C.apply_in_batches(table, rows, valid, 3)
    once = spark_rows(table.current())
    table.merge(C.listings(rows), valid)
    assert spark_rows(table.current()) == once and once


def murmur2(data):
    """MurmurHash2 of 32 bits as the Java producer computes it, signed."""
    mask, m = 0xFFFFFFFF, 0x5BD1E995
    h = 0x9747B28C ^ len(data)
    whole = len(data) // 4 * 4
    for i in range(0, whole, 4):
        k = int.from_bytes(data[i:i + 4], "little") * m & mask
        h = (h * m & mask) ^ ((k ^ k >> 24) * m & mask)
    if data[whole:]:
        h = (h ^ int.from_bytes(data[whole:], "little")) * m & mask
    h = (h ^ h >> 13) * m & mask
    h ^= h >> 15
    return h - (1 << 32) if h >> 31 else h


@pytest.mark.parametrize("n", [3, 7])
def test_keys_are_placed_by_their_bytes(spark, folder, n):
    keyed = [(r["topic"], r["partition"], r["offset"], r["key"]) for r in load(folder, "topic_log") if r["key"] is not None]
    assert spark_rows(log_reports.partition_by_key(spark, folder, n)) == rows_of(
        (*place, zlib.crc32(key), zlib.crc32(key) % n) for *place, key in keyed)
    assert spark_rows(log_reports.partition_by_key_murmur2(spark, folder, n)) == rows_of(
        (*place, murmur2(key), (murmur2(key) & 0x7FFFFFFF) % n) for *place, key in keyed)


def test_compressed_copies_hold_the_same_records(spark, folder):
    n = len(load(folder, "topic_log"))
    assert sorted(log_reports.publish_compressed(spark, folder).collect()) == [
        (codec, n, True) for codec in ("gzip", "lz4", "none", "snappy", "zstd")]
