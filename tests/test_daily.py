"""Stores merged in place: what a day rewrites, what a stopped load leaves, and the report over all days."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from parvis.plans import daily, layers
from parvis.sources import buckets


def _files(root):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{root}/*/data/*/*/*.parquet")}


def test_only_touched_buckets_are_rewritten(spark, scratch):
    schema = "id long, v string"
    rows = lambda ids, v: spark.createDataFrame([(i, v) for i in ids], schema)
    replace = lambda old, new: old.join(new.select("id"), "id", "left_anti").unionByName(new)
    root = f"{scratch}/store/x"
    assert buckets.merge_buckets(root, rows(range(200), "a"), ["id"], replace, schema, 16) == list(range(16))
    before = _files(f"{scratch}/store")
    touched = buckets.merge_buckets(root, rows([3, 999], "b"), ["id"], replace, schema, 5)
    assert 1 <= len(touched) <= 2 and before.items() <= _files(f"{scratch}/store").items()
    assert buckets.merge_buckets(root, rows([], "b"), ["id"], replace, schema) == []

    def fails(old, new):
        return replace(old, new).withColumn("v", F.when(F.col("id") == 3, F.raise_error(F.lit("stopped"))).otherwise(F.col("v")))

    with pytest.raises(Exception, match="stopped"):
        buckets.merge_buckets(root, rows([3, 5], "c"), ["id"], fails, schema)
    want = {i: "a" for i in range(200)} | {3: "b", 999: "b"}
    assert {r.id: r.v for r in buckets.read_buckets(spark, root, schema).collect()} == want
    buckets.merge_buckets(root, rows([3, 5], "c"), ["id"], replace, schema)
    assert {r.id: r.v for r in buckets.read_buckets(spark, root, schema).collect()} == want | {3: "c", 5: "c"}


def test_report_equals_running_the_loads(spark, sf0001, scratch):
    report = {r.load_date: r for r in daily.show_store_daily_merge(spark, sf0001).collect()}
    landed = {r[0] for r in layers.show_records(spark, sf0001).select(F.to_date("ingested_at")).distinct().collect()}
    assert report.keys() <= landed
    daily.start_stores(spark, sf0001, scratch, 8)

    def held():
        documents = buckets.read_buckets(spark, f"{scratch}/documents", daily.DOCUMENT_SCHEMA)
        newest = documents.agg(F.max("snapshot_date")).first()[0]
        return (documents.count(), documents.where(F.col("snapshot_date") == newest).count(),
                buckets.read_buckets(spark, f"{scratch}/edges", daily.EDGE_STORE_SCHEMA).count())

    days = sorted(report)[:9]
    for day in days:
        rewritten = daily.run_daily_merge(spark, sf0001, scratch, day)
        r = report[day]
        assert held() == (r.total_after, r.current_after, r.edges_after)
        assert len(rewritten["documents"]) <= r.inserted + r.replaced
    daily.run_daily_merge(spark, sf0001, scratch, day)
    assert held() == (r.total_after, r.current_after, r.edges_after)
    assert any(r.ignored for r in report.values()) and any(0 < r.inserted + r.replaced < 4 for r in report.values())
