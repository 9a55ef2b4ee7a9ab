"""The programme as visitors see it: every current show in its last sound version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parvis.operators import cleaning
from parvis.plans import layers, quality
from parvis.session import cut_lineage
from parvis.sources import storage, tables

#: Reasons beside the rules that every Silver show must keep.
ROWS_DISAGREE = "rows_disagree"
VENUE_UNKNOWN = "venue_unknown"


def _failures() -> Column:
    """Names of the rules that a row of Silver columns and ``known_venue`` fails."""
    rules = quality.silver_rules()["shows"] | {VENUE_UNKNOWN: F.col("known_venue")}
    return F.filter(F.array(*[F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules.items()]), lambda r: r.isNotNull())


def show_versions(records: DataFrame, venues: DataFrame) -> DataFrame:
    """id, snapshot_date, show (a surviving row's Silver columns) and failures, per id and snapshot.

    A version is sound if it has no failures: its rows agree, keep all rules and name one of ``venues``.
    """
    known = venues.select(F.col("id").alias("venue_id"), F.lit(True).alias("known_venue")).distinct()
    rows = cleaning.valid_shows(records, ["snapshot_date"]).join(known, "venue_id", "left").withColumn("failures", _failures())
    show = F.struct(*[c for c in cleaning.SHOW_COLUMNS if c != "id"])
    versions = rows.groupBy("id", "snapshot_date").agg(
        F.min(show).alias("show"), F.max(show).alias("other"), F.array_distinct(F.flatten(F.collect_set("failures"))).alias("failures"))
    disagree = F.when(~F.col("show").eqNullSafe(F.col("other")), F.array(F.lit(ROWS_DISAGREE))).otherwise(F.array().cast("array<string>"))
    return versions.select("id", "snapshot_date", "show", F.array_sort(F.concat("failures", disagree)).alias("failures"))


def _last_sound(versions: DataFrame, newest) -> DataFrame:
    """id, failures of its newest version, and the last sound one (null for none) of all shows in the ``newest`` snapshot."""
    version = F.struct("snapshot_date", "show")
    now = F.col("snapshot_date") == F.lit(newest)
    return versions.groupBy("id").agg(
        F.max(F.when(F.size("failures") == 0, version)).alias("sound"), F.max(F.when(now, F.col("failures"))).alias("failures")).where("failures IS NOT NULL")


def _current(spark: SparkSession, data_dir: str) -> tuple[DataFrame, object]:
    records = layers.show_records(spark, data_dir)
    newest = tables.latest_value(records, "snapshot_date", layers.SHOWS_SOURCE)
    return _last_sound(show_versions(records, layers.silver_venues(spark, data_dir)), newest), newest


def _published(shows: DataFrame, newest) -> DataFrame:
    return shows.where("sound IS NOT NULL").select(
        "id", F.col("sound.snapshot_date").alias("version_date"), (F.col("sound.snapshot_date") == F.lit(newest)).alias("is_current"), "sound.show.*")


def programme_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current programme in sound listings only; a show whose newest listing is faulty keeps its last sound one."""
    return _published(*_current(spark, data_dir))


def run_publish(spark: SparkSession, data_dir: str, root: str) -> None:
    """Publish the programme under ``root``/programme, and under ``root``/held_back the shows withheld or shown in an older version.

    Visitors read the earlier programme until the new one is complete.
    """
    shows, newest = _current(spark, data_dir)
    shows = cut_lineage(shows)
    held_back = shows.where(F.size("failures") > 0).select("id", F.col("sound.snapshot_date").alias("shown_version"), "failures")
    storage.publish(held_back, f"{root}/held_back")
    storage.publish(_published(shows, newest), f"{root}/programme")
