"""Repeatable bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, those with the smallest hashes of ``key``.

    Each task keeps ``limit`` rows at most, so pass narrow rows (ids and labels, no texts).
    """
    return rows.orderBy(F.xxhash64(key), key).limit(limit)
