"""Readers for the landed raw tables and the written layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parvis.session import MissingInputError

# Raw landed tables, one Parquet dataset each under a data folder.
SHOW_RECORDS = "show_records"
SHOW_PAGES = "show_pages"
OSM_ELEMENTS = "osm_elements"
PARKING_FEATURES = "parking_features"
BIKE_READINGS = "bike_station_readings"
GTFS_ARCHIVES = "gtfs_archives"
CATALOG = "catalog_datasets"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table; Catalyst prunes its columns and pushes filters to the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_layer(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan a written Silver or Gold table, failing with its name when it is missing."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # the analyzer reports a missing path at definition time
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(name, f"table not found at {path}") from exc
        raise


def latest_value(df: DataFrame, column: str, source: str):
    """Greatest value of a partition-like column; raises naming ``source`` when empty.

    Reading one column's maximum is a small job on column statistics; the value
    then filters the scan as a literal, so Parquet skips other row groups.
    """
    latest = df.agg(F.max(column)).first()[0]
    if latest is None:
        raise MissingInputError(source, f"no {column} present")
    return latest


def latest_slice(df: DataFrame, column: str, source: str) -> DataFrame:
    """Rows holding the greatest value of ``column``, every other column as given."""
    return df.where(F.col(column) == F.lit(latest_value(df, column, source)))


def read_bronze(spark: SparkSession, root: str, source: str, schema: str | None = None) -> DataFrame:
    """All dated partitions of a Bronze source written by ``write_snapshot``.

    The partition column ``snapshot_date`` is discovered from the folder names,
    so filtering on it prunes every other day's files unread. Fails naming the
    source when nothing has been written.
    """
    path = f"{root.rstrip('/')}/{source}"
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        df = reader.option("basePath", path).json(path)
    except Exception as exc:
        raise MissingInputError(source, f"no Bronze snapshot under {path}") from exc
    if "snapshot_date" not in df.columns:
        raise MissingInputError(source, f"no dated snapshot under {path}")
    return df


def read_latest_bronze(spark: SparkSession, root: str, source: str, schema: str | None = None) -> DataFrame:
    """Rows of the newest dated partition of a Bronze source; fails naming the source when there is none."""
    return latest_slice(read_bronze(spark, root, source, schema), "snapshot_date", source)
