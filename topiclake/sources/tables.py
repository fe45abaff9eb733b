"""Reading the stored tables a job works on, by name, from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topiclake.schemas import ENVELOPE_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder``.

    Jobs start by reading tables, so this is where a session handed in from
    outside gets the settings the jobs rely on (UTC time, JSON and map key
    policies, a checkpoint directory).
    """
    from topiclake.session import apply_defaults, checkpoint_root
    apply_defaults(spark)
    checkpoint_root(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The stored topic log with the envelope columns in their usual order."""
    return read_table(spark, folder, "topic_log").select(*ENVELOPE_COLUMNS)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this job wrote earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` as a stream: first all files there are, then those added later.

    All files that have arrived make one micro-batch, so that no order among them is lost.
    """
    # The pattern matches this name alone; Spark takes a single file only by a pattern.
    path = f"{folder.rstrip('/')}/{name}.parque[t]"
    return spark.readStream.schema(read_table(spark, folder, name).schema).parquet(path)
