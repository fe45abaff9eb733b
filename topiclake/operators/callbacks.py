"""Callers' own Python functions applied to records.

Serializers and deserializers, and per-record handlers, run inside Arrow
batches on the executors (pandas UDFs and ``mapInPandas``).  This is the slow
path, kept for code the built-in column functions cannot express; records
still never pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StructType

from topiclake.operators.profile import OFFSET_CHUNK


def serializer(fn: Callable[[dict], bytes | None]) -> Callable[[Column], Column]:
    """A column function applying ``fn`` to each row of a struct column, giving bytes."""
    @pandas_udf(BinaryType())
    def run(rows: pd.DataFrame) -> pd.Series:
        return pd.Series([None if r is None else fn(r) for r in rows.to_dict("records")], dtype=object)
    return run


def deserializer(fn: Callable[[bytes], dict | None], schema: StructType) -> Callable[[Column], Column]:
    """A column function applying ``fn`` to each value, giving a struct of ``schema``."""
    names = schema.fieldNames()

    @pandas_udf(schema)
    def run(values: pd.Series) -> pd.DataFrame:
        out = []
        for v in values:
            d = fn(bytes(v)) if v is not None else None
            out.append({n: (d.get(n) if isinstance(d, dict) else None) for n in names})
        return pd.DataFrame(out, columns=names)
    return run


def handle_records(log: DataFrame, handler: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str,
                   chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Run ``handler`` over records in offset order within each topic partition.

    Each topic partition is cut into offset ranges of ``chunk``; one task
    takes whole ranges and hands them to the handler in offset order, so a
    large partition is spread over many tasks.
    """
    keyed = log.withColumn("_chunk", F.floor(F.col("offset") / chunk))
    ordered = (keyed.repartition("topic", "partition", "_chunk")
               .sortWithinPartitions("topic", "partition", "_chunk", "offset").drop("_chunk"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield handler(b)
    return ordered.mapInPandas(run, schema)
