"""Options for Spark's Kafka source and sink: ``spark.read.format("kafka").options(**...)``."""

from __future__ import annotations

CODECS = ("none", "gzip", "snappy", "lz4", "zstd")


def reader_options(servers: str, topic: str, start: str = "earliest", end: str | None = None,
                   fail_on_loss: bool = True) -> dict[str, str]:
    """Options to read ``topic`` from ``start``: earliest, latest or offsets as JSON text.

    ``operators.groups.reader_offsets`` makes such texts from committed positions. Streams take
    no ``end``.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": start,
               "failOnDataLoss": str(fail_on_loss).lower()}
    return options if end is None else options | {"endingOffsets": end}


def writer_options(servers: str, topic: str, compression: str = "none") -> dict[str, str]:
    """Options to append rows with ``key`` and ``value`` to ``topic``."""
    if compression not in CODECS:
        raise ValueError(f"unknown compression {compression!r}")
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.compression.type": compression,
            "kafka.acks": "all"}
