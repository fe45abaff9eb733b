"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from topiclake.session import checkpoint_root
from topiclake.sources.tables import delete_own_path

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new folder below the checkpoint folder and read them back.

    Later steps then start from the files: an executor lost on the way costs no earlier step.
    Spark would keep the shuffle files of this finished step as long as the session holds its
    plan; they are deleted with the write, so that disks hold one step at a time.
    """
    spark = rows.sparkSession
    path = f"{checkpoint_root(spark)}/topiclake/{name}-{uuid.uuid4().hex[:12]}"
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    found = spark.read.schema(rows.schema).parquet(path)
    _FOLDERS[found] = path
    return found


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``written`` made and no later step reads."""
    for table in tables:
        delete_own_path(table.sparkSession, _FOLDERS.pop(table))
