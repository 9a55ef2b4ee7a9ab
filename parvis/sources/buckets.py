"""Tables kept in buckets, so that a small batch rewrites only the buckets it touches.

A row's key decides its bucket. Every merge writes the touched buckets anew into a
folder of its own and then a version: one small file that names each bucket's folder.
Until that file exists readers see the version before, whose files stay as they are.
So a merge that stops midway changes nothing, and can be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_SCHEMA = "version long, buckets int, bucket int, folder string"
BUCKETS = 64


def _latest(spark: SparkSession, root: str) -> tuple[int, int | None, dict[int, str]]:
    """(version, number of buckets, folder of each bucket in use); one row per bucket reaches the driver."""
    try:
        versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{root}/versions/*")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return 0, None, {}
        raise
    version = versions.agg(F.max("version")).first()[0]
    rows = versions.where(F.col("version") == F.lit(version)).collect()
    return (version, rows[0]["buckets"], {r["bucket"]: r["folder"] for r in rows}) if rows else (0, None, {})


def _read(spark: SparkSession, root: str, folders: dict[int, str], schema: str) -> DataFrame:
    paths = [f"{root}/data/{folder}/bucket={bucket}" for bucket, folder in sorted(folders.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_buckets(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows of the newest complete version; none if there is no store."""
    return _read(spark, root.rstrip("/"), _latest(spark, root.rstrip("/"))[2], schema)


def merge_buckets(root: str, batch: DataFrame, keys: list[str], merge: Callable[[DataFrame, DataFrame], DataFrame],
                  schema: str, buckets: int = BUCKETS) -> list[int]:
    """Replace the buckets that ``batch`` touches by ``merge(their rows, batch)``; returns those buckets.

    ``batch`` is read more than once and must give the same rows each time.
    ``buckets`` counts only for a new store.
    """
    spark, root = batch.sparkSession, root.rstrip("/")
    version, known, folders = _latest(spark, root)
    of_row = F.pmod(F.xxhash64(*keys), F.lit(known or buckets)).cast("int")
    touched = sorted(r[0] for r in batch.select(of_row).distinct().collect())
    if not touched:
        return []
    old = _read(spark, root, {b: folders[b] for b in touched if b in folders}, schema)
    folder = uuid.uuid4().hex
    merge(old, batch).withColumn("bucket", of_row).repartition("bucket").write.partitionBy("bucket").parquet(f"{root}/data/{folder}")
    rows = [(version + 1, known or buckets, b, f) for b, f in (folders | dict.fromkeys(touched, folder)).items()]
    spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.parquet(f"{root}/versions/{uuid.uuid4().hex}")
    return touched
