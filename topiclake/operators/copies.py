"""What a copy of a log lost, added, repeated or changed.

Both logs are summed up in digests of offset ranges, and these in digests of wide ranges. Where
the wide ones agree nothing else is looked at, and records are read and moved only for the narrow
ranges that differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACE = ["topic", "partition"]
FIELDS = ["key", "value", "timestamp"]
SUMS = ["records", "a_low", "a_high", "b_low", "b_high"]
RANGE = 1024  # offsets in a narrow range
FAN = 1024  # narrow ranges in a wide one
MOST_SENT = 200_000  # ranges sent to all tasks, about 20 MB


def range_digests(log: DataFrame, size: int = RANGE) -> DataFrame:
    """(topic, partition, range, sums) of the records in every range of ``size`` offsets.

    The sums of two 64-bit hashes, each in two halves, do not depend on the records' order.
    """
    # The hash passes over nulls, so what is null is hashed as well.
    content = ["offset", *FIELDS, *[F.col(c).isNull() for c in FIELDS]]
    hashed = log.select(*PLACE, F.floor(F.col("offset") / size).alias("range"),
                        *[F.xxhash64(F.lit(name), *content).alias(name) for name in "ab"])
    halves = [F.sum(half).alias(f"{name}_{part}") for name in "ab" for part, half in
              (("low", F.col(name).bitwiseAND(0xFFFFFFFF)), ("high", F.shiftrightunsigned(name, 32)))]
    return hashed.groupBy(*PLACE, "range").agg(F.count("*").alias("records"), *halves)


def unequal_ranges(original: DataFrame, copy: DataFrame, size: int = 1) -> DataFrame:
    """(topic, partition, range) of every ``size`` neighbouring ranges whose digests differ in sum."""
    place = [*PLACE, F.floor(F.col("range") / size).alias("range")]
    negative = copy.select(*PLACE, "range", *[(-F.col(c)).alias(c) for c in SUMS])
    return (original.unionByName(negative).groupBy(*place).agg(*[F.sum(c).alias(c) for c in SUMS])
            .where(" or ".join(f"{c} <> 0" for c in SUMS)).select(*PLACE, "range"))


def _only(rows: DataFrame, ranges: DataFrame, size: int, of: str) -> DataFrame:
    """``rows`` whose column ``of`` lies in one of the ``ranges`` of ``size``."""
    ranges = ranges.select(*[F.col(c).alias(f"_{c}") for c in [*PLACE, "range"]])
    inside = F.floor(F.col(of) / size).eqNullSafe(F.col("_range"))
    for c in PLACE:
        inside = inside & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(ranges, inside, "left_semi")


def copy_differences(original: DataFrame, copy: DataFrame, root: str, size: int = RANGE, fan: int = FAN) -> DataFrame:
    """Every position (topic, partition, offset) at which ``copy`` differs from ``original``.

    ``status`` is 'repeated' if the copy holds the position more than once, else 'missing' (only in
    the original), 'extra' (only in the copy) or 'changed'; then ``fields`` names those of key,
    value and timestamp that differ. Null equals null alone. A position that the original repeats
    and the copy holds once is 'changed', with no fields if all its records are alike. Equal logs
    give no rows, whatever their order and files. The digests and the ranges that differ are
    written below ``root``.
    """
    spark = original.sparkSession
    digests = []
    for name, log in (("original", original), ("copy", copy)):
        range_digests(log, size).write.parquet(f"{root}/digests/{name}")
        digests.append(spark.read.parquet(f"{root}/digests/{name}"))
    wide = unequal_ranges(*digests, fan)
    unequal_ranges(*[_only(side, wide, fan, "range") for side in digests]).write.parquet(f"{root}/ranges")
    opened = spark.read.parquet(f"{root}/ranges")
    if opened.count() <= MOST_SENT:
        opened = F.broadcast(opened)

    sides = [_only(log.select(*PLACE, "offset", *FIELDS), opened, size, "offset")
             .withColumns({"here": F.lit(here), "there": F.lit(1 - here)}) for log, here in ((original, 1), (copy, 0))]
    # Equal records are counted first, so that a position repeated very often stays small.
    counted = (sides[0].unionByName(sides[1]).groupBy(*PLACE, "offset", *FIELDS)
               .agg(F.sum("here").alias("here"), F.sum("there").alias("there")))
    unlike = [F.when(F.min(F.struct(c)) != F.max(F.struct(c)), F.lit(c)) for c in FIELDS]
    status = (F.when(F.col("there") > 1, "repeated").when(F.col("there") == 0, "missing")
              .when(F.col("here") == 0, "extra").otherwise("changed"))
    return (counted.groupBy(*PLACE, "offset")
            .agg(F.max(F.col("here") != F.col("there")).alias("differs"), F.sum("here").alias("here"),
                 F.sum("there").alias("there"), F.array_compact(F.array(*unlike)).alias("fields"))
            .where("differs").withColumn("status", status)
            .select(*PLACE, "offset", "status", F.when(F.col("status") == "changed", F.col("fields")).alias("fields")))
