"""Order-dependent operators that stay parallel when groups are large.

A topic partition, a consumer group or a metric target can hold a large
share of all rows, so a window over the whole group would run in one task.
These helpers cut each group into ordered chunks (ranges of the ordering
column), work inside each chunk in parallel and carry what crosses a chunk
boundary through a small per-chunk table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def _join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def range_chunks(df: DataFrame, order_col: str, chunks: int) -> Column:
    """A chunk number 0..chunks-1 from the range of a numeric or time column.

    Ranges hold about as many rows each, whatever outliers there are. Only their borders,
    approximate quantiles, reach the driver.
    """
    dtype = df.schema[order_col].dataType.simpleString()
    as_num = F.unix_micros(F.col(order_col).cast("timestamp")) if dtype.startswith("timestamp") else F.col(order_col)
    as_num = as_num.cast("double")
    borders = df.select(as_num.alias("n")).approxQuantile("n", [i / chunks for i in range(1, chunks)], 0.25 / chunks)
    passed = [F.when(as_num >= cut, 1).otherwise(0) for cut in sorted(set(borders))]
    return F.when(as_num.isNotNull(), reduce(add, passed, F.lit(0)).cast("bigint"))


def number_rows(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
                out: str = "seq", chunk: Column | None = None, start: Column | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order_cols`` order within each group.

    ``chunk`` must not decrease along the order (by default, ranges of the
    first order column).  Each chunk is numbered by its own task; a prefix sum
    over the small per-chunk count table supplies each chunk's first number.
    ``start`` adds a per-row base (for example the partition's end offset).
    The order must be total for the numbers to be repeatable.
    """
    group_cols = list(group_cols)
    if chunk is None:
        chunk = range_chunks(df, order_cols[0], _parallelism(df) * 4)
    within = Window.partitionBy(*group_cols, CHUNK).orderBy(*_cols(order_cols))
    keyed = df.withColumn(CHUNK, chunk).withColumn("_rn", F.row_number().over(within))
    # Counted from the numbered rows, so that the input is computed and shuffled once.
    counts = keyed.groupBy(*group_cols, CHUNK).agg(F.max("_rn").cast("bigint").alias("_n"))
    prefix = Window.partitionBy(*group_cols).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(*group_cols, CHUNK,
                          F.coalesce(F.sum("_n").over(prefix), F.lit(0)).alias("_base"))
    bases = bases.select(*[F.col(c).alias(f"_b_{c}") for c in group_cols + [CHUNK]], "_base")
    cond = F.lit(True)
    for c in group_cols + [CHUNK]:
        cond = cond & keyed[c].eqNullSafe(bases[f"_b_{c}"])
    joined = keyed.join(bases, cond, "inner").drop(*[f"_b_{c}" for c in group_cols + [CHUNK]])
    seq = F.col("_rn") - 1 + F.col("_base")
    if start is not None:
        seq = seq + start
    return joined.withColumn(out, seq.cast("bigint")).drop("_base", "_rn", CHUNK)


def previous_row(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                 chunk: Column, cols: Sequence[str], prefix: str = "prev_",
                 distinct: bool = False) -> DataFrame:
    """Add ``prev_<c>`` holding column ``c`` of the previous row in order.

    The previous row may lie in an earlier chunk of the same group.  The
    order must be total (add tie-breaking columns).  With ``distinct``,
    repeated rows count once: rows are shuffled by group and chunk first, so
    removing the repeats and ordering the chunks share that one shuffle.
    """
    group_cols, order_cols, cols = list(group_cols), list(order_cols), list(cols)
    keyed = df.withColumn(CHUNK, chunk)
    if distinct:
        keyed = keyed.repartition(*group_cols, CHUNK).distinct()
    within = Window.partitionBy(*group_cols, CHUNK).orderBy(*_cols(order_cols))
    whole = Window.partitionBy(*group_cols, CHUNK)
    inner = keyed.select("*", F.row_number().over(within).alias("_rn"), F.count(F.lit(1)).over(whole).alias("_cn"),
                         *[F.lag(c).over(within).alias(f"_lag_{c}") for c in cols])
    # Each chunk's last row comes from the windowed rows themselves, so the
    # input is computed and shuffled once for both branches.
    tails = inner.where(F.col("_rn") == F.col("_cn")).select(
        *group_cols, CHUNK, F.struct(*_cols(cols)).alias("_last"))
    tails = tails.withColumn(
        "_prev_last", F.lag("_last").over(Window.partitionBy(*group_cols).orderBy(CHUNK)))
    tails = tails.select(*[F.col(c).alias(f"_t_{c}") for c in group_cols + [CHUNK]], "_prev_last")
    cond = F.lit(True)
    for c in group_cols + [CHUNK]:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    joined = inner.join(tails, cond, "left")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(F.col("_rn") == 1, F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}")).alias(prefix + c)
          for c in cols])
    return out


def running_max_before(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                       chunk: Column, col: str, out: str) -> DataFrame:
    """Add ``out`` = the greatest ``col`` among earlier rows of the group."""
    group_cols, order_cols = list(group_cols), list(order_cols)
    keyed = df.withColumn(CHUNK, chunk)
    within = (Window.partitionBy(*group_cols, CHUNK).orderBy(*_cols(order_cols))
              .rowsBetween(Window.unboundedPreceding, -1))
    inner = keyed.withColumn("_in_max", F.max(col).over(within))
    # Aggregated from the windowed rows, whose shuffle already groups each chunk.
    per_chunk = inner.groupBy(*group_cols, CHUNK).agg(F.max(col).alias("_chunk_max"))
    earlier = Window.partitionBy(*group_cols).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.select(*[F.col(c).alias(f"_t_{c}") for c in group_cols + [CHUNK]],
                                 F.max("_chunk_max").over(earlier).alias("_before"))
    cond = F.lit(True)
    for c in group_cols + [CHUNK]:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    joined = inner.join(per_chunk, cond, "left")
    return joined.select(*[F.col(c) for c in df.columns],
                         F.greatest(F.col("_in_max"), F.col("_before")).alias(out))


def count_below(records: DataFrame, points: DataFrame, group_cols: Sequence[str],
                value_col: str, point_col: str, chunk_size: int, out: str) -> DataFrame:
    """For each point row, count records of its group with value < point.

    Records are cut into value ranges of ``chunk_size``; whole ranges below
    the point come from a running total over per-range counts, and only the
    point's own range is compared row by row.  Work is done once per
    distinct (group, point value) and joined back to the points.
    """
    group_cols = list(group_cols)
    rec = records.select(*group_cols, F.col(value_col).alias("_v"))
    rec = rec.withColumn(CHUNK, F.floor(F.col("_v") / chunk_size).cast("bigint"))
    per_chunk = rec.groupBy(*group_cols, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*group_cols).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, 0)
    cum = per_chunk.select(*group_cols, CHUNK, F.sum("_n").over(upto).alias("_cum"))
    pts = (points.select(*group_cols, F.col(point_col).alias("_p")).distinct()
           .withColumn("_pchunk", F.floor(F.col("_p") / chunk_size).cast("bigint")))
    # Records in all chunks strictly below the point's chunk: the running
    # total of the nearest earlier chunk, found by ordering points just
    # before the chunk rows of their own range.
    marks = cum.select(*group_cols, F.col(CHUNK).alias("_c"), "_cum",
                       F.lit(0).alias("_is_point"), F.lit(None).cast("bigint").alias("_p"))
    asks = pts.select(*group_cols, F.col("_pchunk").alias("_c"), F.lit(None).cast("bigint").alias("_cum"),
                      F.lit(1).alias("_is_point"), F.col("_p").cast("bigint"))
    order = Window.partitionBy(*group_cols).orderBy(F.col("_c"), F.col("_is_point").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    below = (marks.unionByName(asks)
             .withColumn("_whole", F.last("_cum", ignorenulls=True).over(order))
             .where(F.col("_is_point") == 1).select(*group_cols, "_p", "_whole"))
    # Records in the point's own chunk with a smaller value.
    same = (pts.join(rec.withColumnRenamed(CHUNK, "_pchunk"), group_cols + ["_pchunk"], "inner")
            .where(F.col("_v") < F.col("_p"))
            .groupBy(*group_cols, "_p").agg(F.count(F.lit(1)).alias("_part")))
    counts = (pts.select(*group_cols, F.col("_p").cast("bigint"))
              .join(below, group_cols + ["_p"], "left").join(same, group_cols + ["_p"], "left")
              .select(*[F.col(c).alias(f"_k_{c}") for c in group_cols], F.col("_p").alias("_k_p"),
                      (F.coalesce(F.col("_whole"), F.lit(0)) + F.coalesce(F.col("_part"), F.lit(0)))
                      .cast("bigint").alias(out)))
    cond = points[point_col].cast("bigint").eqNullSafe(counts["_k_p"])
    for c in group_cols:
        cond = cond & points[c].eqNullSafe(counts[f"_k_{c}"])
    return points.join(counts, cond, "left").drop(*[f"_k_{c}" for c in group_cols], "_k_p")


def _parallelism(df: DataFrame) -> int:
    try:
        return max(1, int(df.sparkSession.sparkContext.defaultParallelism))
    except Exception:
        return 8
