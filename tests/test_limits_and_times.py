"""Cases at the edges: oversized numbers, many hot keys, time zones, jobs that must stop."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from topiclake.operators import groups, profile
from topiclake.plans import consumers


def test_every_hot_key_is_named(spark):
    log = spark.range(5000).select(F.lit("t").alias("topic"), (F.col("id") % 500).cast("string").cast("binary").alias("key"))
    assert profile.approx_hot_keys(log, 0.001).count() == 500
    with pytest.raises(ValueError):
        profile.approx_hot_keys(log, 1e-7)


def test_small_key_counts_are_exact(spark):
    log = spark.createDataFrame([("t", 0, k) for k in (b"", b"a", b"a", None)] + [("t", 1, None)], "topic string, partition int, key binary")
    assert {tuple(r) for r in profile.approx_distinct_keys(log).collect()} == {("t", 0, 4, 2), ("t", 1, 1, 0)}


def test_fail_policy_stops_every_action(spark, sf001):
    with pytest.raises(PySparkException):
        consumers.error_policy(spark, sf001, "fail").count()


def test_start_without_commits_stops_every_action(spark):
    log = spark.createDataFrame([("t", 0, 5)], "topic string, partition int, offset bigint")
    commits = spark.createDataFrame([], "group_id string, topic string, partition int, next_offset bigint, "
                                        "committed_at timestamp, member_id string")
    with pytest.raises(PySparkException):
        groups.start_positions(log, commits, "g", "t", "none").count()


def test_integers_of_any_size_are_integers(spark):
    from topiclake.functions import jsonval as J
    texts = {"99999999999999999999": None, "1" * 60: None, "2.0": "schema_mismatch", "1e2": "schema_mismatch", "5": None, "null": None,
             '"5"': "schema_mismatch", "99999999999999999999.0": "schema_mismatch"}
    frame = spark.createDataFrame([(t, f'{{"quantity": {t}}}'.encode()) for t in texts], "t string, value binary")
    assert {r.t: r.e for r in frame.select("t", J.error_class("value", {"quantity": "integer"}).alias("e")).collect()} == texts


def test_numbers_as_text_are_plain_decimals(spark):
    from topiclake.functions import jsonval as J
    texts = {"2.0": "2", "1e2": "100", "12": "12", "1.50": "1.5", "1.5e-3": "0.0015", '"2.0"': "2.0", "true": None}
    frame = spark.createDataFrame([(t, f'{{"id": {t}}}') for t in texts], "t string, v string")
    assert {r.t: r.e for r in frame.select("t", J.member_text(J.json_object("v"), "id").alias("e")).collect()} == texts
