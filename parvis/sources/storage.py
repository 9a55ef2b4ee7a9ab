"""Writers for Bronze snapshots, Silver/Gold layers, graph datasets and exports.

Row counts are gathered with ``DataFrame.observe`` during the write itself, so
a table is never computed twice just to report its size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parvis.session import MissingInputError


def _observed_write(df: DataFrame, write) -> int:
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write(observed)
    return int(obs.get.get("rows", 0) or 0)


def write_layer(df: DataFrame, path: str) -> int:
    """Overwrite a Silver or Gold table as Snappy Parquet; returns rows written."""
    return _observed_write(df, lambda d: d.write.mode("overwrite").option("compression", "snappy").parquet(path))


def write_snapshot(df: DataFrame, root: str, date_column: str = "snapshot_date") -> int:
    """Write a dated Bronze JSON partition; a same-day rerun replaces only that day."""
    return _observed_write(
        df,
        lambda d: d.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false").partitionBy(date_column).json(root),
    )


def require_rows(df: DataFrame, source: str) -> DataFrame:
    """Validate that a batch is non-empty before it is saved."""
    if df.isEmpty():
        raise MissingInputError(source, "the batch is empty")
    return df


def write_json(df: DataFrame, path: str) -> int:
    """Overwrite a JSON dataset, writing NULL fields out."""
    return _observed_write(df, lambda d: d.write.mode("overwrite").option("ignoreNullFields", "false").json(path))


def write_csv(df: DataFrame, path: str) -> int:
    """Overwrite a UTF-8 CSV dataset with one header row; arrays become compact JSON text.

    Quotes inside values are doubled, white space is kept, and an empty text is
    written as two quotes, a NULL as nothing.
    """
    cols = [F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() in ("array", "map", "struct")
            else F.col(f.name) for f in df.schema.fields]
    return _observed_write(
        df.select(*cols),
        lambda d: d.write.mode("overwrite").option("header", "true").option("encoding", "UTF-8").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path),
    )


def publish(df: DataFrame, root: str) -> None:
    """Write a new version of a table; readers see the last one until this one is complete."""
    spark, folder = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{root}/data/{folder}")
    row = spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(folder).alias("folder"))
    row.coalesce(1).write.mode("append").parquet(f"{root}/versions")


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of a published table."""
    newest = spark.read.parquet(f"{root}/versions").agg(F.max(F.struct("published_at", "folder")).alias("v")).first()
    return spark.read.parquet(f"{root}/data/{newest.v.folder}")
