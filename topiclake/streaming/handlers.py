"""A caller's function run on every record of a stream, in order."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.streaming.consume import run_available

HANDLED_DDL = "partition int, offset bigint, line string, failed boolean, error string"


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def _fraction(text: str) -> float | int:
    value = float(text)
    return int(value) if value.is_integer() and abs(value) < 1e21 else value


def chat_line(record: dict) -> str:
    """'user: message' of a chat record, as a template string of the chat client shows it.

    Raises an error for values that are not UTF-8 text holding one JSON object.
    """
    said = json.loads((record["value"] or b"").decode("utf-8"), parse_constant=_no_number, parse_float=_fraction)
    if not isinstance(said, dict):
        raise ValueError("the value is no JSON object")

    def shown(name: str) -> str:
        value = said.get(name, "undefined")
        return value if isinstance(value, str) else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return f"{shown('user')}: {shown('message')}"


def handle_stream(records: DataFrame, function: Callable[[dict], str], root: str, checkpoint: str) -> DataFrame:
    """Run ``function`` on each record (a dict of the envelope columns) as it arrives.

    Within a topic partition it gets the records in ascending offset order, one after another, as
    consumers of a topic expect; so each partition's share of a micro-batch is read by one task,
    in small pieces. Micro-batches follow each other and hold all that has arrived. When the
    function raises an error, the record counts as failed and the stream goes on. A repeated batch
    runs the function again, but replaces its first output. Returns (partition, offset, line,
    failed); ``root``/failed holds the failed records with the error's message.
    """
    spark, names = records.sparkSession, ["topic", "partition", "offset", "key", "value", "timestamp"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = pa.schema([("partition", pa.int32()), ("offset", pa.int64()), ("line", pa.string()), ("failed", pa.bool_()),
                          ("error", pa.string())])
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                done = []
                for record in batch.slice(at, 1000).to_pylist():
                    line = error = None
                    try:
                        line = function(record)
                        if line is not None:
                            line.encode()
                    except Exception as raised:  # whatever the caller's function raises fails this record alone
                        line, error = None, f"{type(raised).__name__}: {raised}".encode(errors="replace").decode()
                    done.append({"partition": record["partition"], "offset": record["offset"], "line": line,
                                 "failed": error is not None, "error": error})
                yield pa.RecordBatch.from_pylist(done, kept)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.select(*names).repartition("topic", "partition").sortWithinPartitions("topic", "partition", "offset")
        path = f"{root}/handled/batch={batch_id}"
        ordered.mapInArrow(run, HANDLED_DDL).write.mode("overwrite").parquet(path)
        failed = spark.read.schema(HANDLED_DDL).parquet(path).where("failed")
        failed.select("partition", "offset", "error").write.mode("overwrite").parquet(f"{root}/failed/batch={batch_id}")

    run_available(records.writeStream.foreachBatch(handle), checkpoint)
    return spark.read.schema(f"{HANDLED_DDL}, batch bigint").parquet(f"{root}/handled").drop("error", "batch")
