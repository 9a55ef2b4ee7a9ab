"""Festival programme analytics over Silver shows and the daily Bronze snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parvis.functions.text import DECIMAL_TEXT, ISO_DATE_TEXT
from parvis.operators import cleaning, components
from parvis.plans import layers

# The five canonical show categories.
CATEGORIES = ["Théâtre", "Danse", "Musique", "Cirque & Arts de la rue", "Performance"]

# A valid start time: hour 00–23, minute 00–59.
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"

# Width of the time slots used to pair overlapping performances.
OVERLAP_SLOT_MINUTES = 60


def programme_days(shows: DataFrame) -> DataFrame:
    """One row per show and day it runs, all show columns kept plus ``day``.

    A show runs from date_start to date_end inclusive; a NULL end means the
    start day only; an end before the start gives no rows.
    """
    end = F.coalesce("date_end", "date_start")
    runs = shows.where(end >= F.col("date_start"))
    return runs.withColumn("day", F.explode(F.sequence("date_start", end)))


def daily_programme(spark: SparkSession, data_dir: str) -> DataFrame:
    days = programme_days(layers.silver_shows(spark, data_dir))
    return days.select("day", "id", "title", "venue_id", "time_start", "category")


def programme_by_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per festival day: performances, free, accessible, surtitled, venues and categories."""
    days = programme_days(layers.silver_shows(spark, data_dir))
    venue = F.when(F.col("venue_id") != "", F.col("venue_id"))
    return days.groupBy("day").agg(
        F.count("*").alias("performances"),
        F.count_if(F.col("price_max") == 0).alias("free"),
        F.count_if(F.coalesce("pmr_accessible", F.lit(False))).alias("accessible"),
        F.count_if(F.coalesce("surtitled", F.lit(False))).alias("surtitled"),
        F.countDistinct(venue).alias("venues"),
        F.countDistinct("category").alias("categories"),
    )


def venue_programme_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue: shows, categories, first and last performance dates, free shows."""
    shows = layers.silver_shows(spark, data_dir).where(F.col("venue_id").isNotNull() & (F.col("venue_id") != ""))
    return shows.groupBy("venue_id").agg(
        F.count("*").alias("shows"),
        F.countDistinct("category").alias("categories"),
        F.min("date_start").alias("first_date"),
        F.max(F.coalesce("date_end", "date_start")).alias("last_date"),
        F.count_if(F.col("price_max") == 0).alias("free_shows"),
    )


def busiest_venues_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k venues hosting the most shows, ties by venue id; with free shows and venue names."""
    shows = layers.silver_shows(spark, data_dir).where(F.col("venue_id").isNotNull() & (F.col("venue_id") != ""))
    counts = shows.groupBy("venue_id").agg(
        F.count("*").alias("shows"), F.count_if(F.col("price_max") == 0).alias("free_shows"))
    top = counts.orderBy(F.col("shows").desc(), F.col("venue_id").asc()).limit(k)
    # The ranking window runs over the k rows kept, never over the whole table.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("shows").desc(), F.col("venue_id").asc())))
    names = layers.silver_venues(spark, data_dir).select(F.col("id").alias("venue_id"), F.col("name").alias("venue_name"))
    return ranked.join(names, "venue_id", "left").select(
        F.col("rank").cast("int"), "venue_id", "shows", "free_shows", "venue_name")


def _rank_value(values: DataFrame, group: list[str], value: str, target: F.Column, out: str) -> DataFrame:
    """Per group, the least value whose cumulative count reaches ``target`` (a column of the group).

    Works on the histogram of distinct values per group, so a hot group holding
    a large share of rows is reduced by the map-side count before any window.
    """
    hist = values.groupBy(*group, value).agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_cum", F.sum("_c").over(w))
    return cum.where(F.col("_cum") >= target).groupBy(*group).agg(F.min(value).alias(out))


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category of the current programme: shows, free shows, price range, mean and median minimum price."""
    rows = cleaning.valid_shows(layers.latest_show_records(spark, data_dir))
    per_show = rows.groupBy("id").agg(
        F.min("price_min").alias("price_min"), F.max("price_max").alias("price_max"),
        F.min("category").alias("category"))
    stats = per_show.groupBy("category").agg(
        F.count("*").alias("shows"),
        F.count_if((F.col("price_min") == 0) & (F.col("price_max") == 0)).alias("free_shows"),
        F.min("price_min").alias("min_price"),
        F.max("price_max").alias("max_price"),
        F.avg("price_min").alias("mean_price_min"),
    )
    n = stats.select(F.col("category").alias("_c"), "shows")
    with_n = per_show.join(n, per_show["category"].eqNullSafe(n["_c"])).select("category", "price_min", "shows")
    median = _rank_value(with_n, ["category", "shows"], "price_min", F.ceil(F.col("shows") / 2), "median_price_min")
    m = median.select(F.col("category").alias("_c"), "median_price_min")
    return stats.join(m, stats["category"].eqNullSafe(m["_c"])).select(
        "category", "shows", "free_shows", "min_price", "max_price", "mean_price_min", "median_price_min")


def _clock_minutes(col: str) -> F.Column:
    return F.substring(col, 1, 2).cast("int") * 60 + F.substring(col, 4, 2).cast("int")


def performances(shows: DataFrame) -> DataFrame:
    """venue_id, day, id, category, start and end of every show on every day it runs, in minutes after midnight.

    Shows without a venue, a valid start time or a duration have none. An end may lie past midnight.
    """
    days = programme_days(shows).where(
        F.col("venue_id").isNotNull() & (F.col("venue_id") != "")
        & F.coalesce(F.col("time_start").rlike(CLOCK_TIME), F.lit(False))
        & (F.col("duration_minutes") > 0)
    )
    start = _clock_minutes("time_start").cast("long")
    return days.select("venue_id", "day", "id", "category", start.alias("start"), (start + F.col("duration_minutes")).alias("end"))


def venue_schedule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of shows at one venue on one day whose performances share minutes.

    A range join: each performance is replicated to the hour slots it covers and
    pairs meet on (venue, day, slot); a pair is kept only in the slot where its
    overlap begins, so it appears once. Candidate pairs are limited to
    performances sharing a slot, never all pairs of a busy venue's day.
    """
    perf = performances(layers.silver_shows(spark, data_dir)).drop("category")
    slot = OVERLAP_SLOT_MINUTES
    # Overlaps begin where the later performance starts, so no slot after midnight is needed.
    slotted = perf.withColumn(
        "slot", F.explode(F.sequence(F.floor(F.col("start") / slot), F.least(
            F.floor((F.col("end") - 1) / slot), F.lit((24 * 60 - 1) // slot)))))
    a = slotted.select("venue_id", "day", "slot", F.col("id").alias("show_a"),
                       F.col("start").alias("sa"), F.col("end").alias("ea"))
    b = slotted.select("venue_id", "day", "slot", F.col("id").alias("show_b"),
                       F.col("start").alias("sb"), F.col("end").alias("eb"))
    pairs = a.join(b, ["venue_id", "day", "slot"]).where(F.col("show_a") < F.col("show_b"))
    overlap_start = F.greatest("sa", "sb")
    overlap = F.least("ea", "eb") - overlap_start
    return pairs.where((overlap > 0) & (F.col("slot") == F.floor(overlap_start / slot))).select(
        "venue_id", "day", "show_a", "show_b", overlap.cast("int").alias("overlap_minutes"))


def show_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per show id: first and last snapshot, seats then, seats sold between, first sold-out date."""
    valid = cleaning.valid_shows(layers.show_records(spark, data_dir), keep=["snapshot_date"])
    seats = valid.groupBy("id", "snapshot_date").agg(F.min("remaining_seats").alias("seats"))
    per_id = seats.groupBy("id").agg(
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        F.count("*").cast("int").alias("snapshots"),
        F.min_by("seats", "snapshot_date").alias("first_seats"),
        F.max_by("seats", "snapshot_date").alias("last_seats"),
        F.min(F.when(F.col("seats") == 0, F.col("snapshot_date"))).alias("first_sold_out"),
    )
    return per_id.select(
        "id", "first_snapshot", "last_snapshot", "snapshots", "first_seats", "last_seats",
        (F.col("first_seats") - F.col("last_seats")).cast("int").alias("seats_sold"), "first_sold_out")


def seat_trend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and cleaned category: shows, remaining seats and sold-out shows."""
    silver = cleaning.clean_shows(layers.show_records(spark, data_dir), keep=["snapshot_date"])
    return silver.groupBy("snapshot_date", "category").agg(
        F.count("*").alias("shows"),
        F.sum("remaining_seats").cast("bigint").alias("seats"),
        F.count_if(F.col("remaining_seats") == 0).alias("sold_out"),
    )


# The profile stated in SQL over the raw records, as an independent check.
CATEGORY_VALUE_PROFILE_SQL = """
SELECT category AS raw_category,
       CASE WHEN trim(category, ' ') IN ('Théâtre', 'Danse', 'Musique', 'Cirque & Arts de la rue', 'Performance')
            THEN trim(category, ' ') END AS canonical,
       count(*) AS rows,
       count(DISTINCT id) AS shows
FROM show_records
GROUP BY category
"""


def category_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw category spelling with its rows, distinct shows and canonical category."""
    records = layers.show_records(spark, data_dir)
    trimmed = F.trim("category")
    profile = records.groupBy("category").agg(
        F.count("*").alias("rows"), F.countDistinct("id").alias("shows"))
    return profile.select(
        F.col("category").alias("raw_category"),
        F.when(trimmed.isin(*CATEGORIES), trimmed).alias("canonical"),
        "rows", "shows",
    )


# Parsed show columns judged by the cast-failure profile.
JUDGED_DATE_COLUMNS = ["date_start", "date_end"]
JUDGED_NUMBER_COLUMNS = ["duration_minutes", "remaining_seats", "price_min", "price_max"]


# The profile stated in SQL over the raw records, as an independent check.
CAST_FAILURE_PROFILE_SQL = """
WITH v AS (
  SELECT snapshot_date, 'date_start' AS column_name, date_start AS value, true AS is_date FROM show_records
  UNION ALL SELECT snapshot_date, 'date_end', date_end, true FROM show_records
  UNION ALL SELECT snapshot_date, 'duration_minutes', duration_minutes, false FROM show_records
  UNION ALL SELECT snapshot_date, 'remaining_seats', remaining_seats, false FROM show_records
  UNION ALL SELECT snapshot_date, 'price_min', price_min, false FROM show_records
  UNION ALL SELECT snapshot_date, 'price_max', price_max, false FROM show_records
), j AS (
  SELECT *,
         CASE WHEN is_date THEN coalesce(regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                         AND try_strptime(value, '%Y-%m-%d') IS NOT NULL, false)
              ELSE coalesce(regexp_full_match(trim(value, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'), false)
         END AS ok
  FROM v
)
SELECT snapshot_date, column_name,
       count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL AND trim(value, ' ') = '') AS empty_values,
       count(*) FILTER (WHERE value IS NOT NULL AND trim(value, ' ') <> '' AND NOT ok) AS unparsable,
       count(*) FILTER (WHERE value IS NOT NULL AND trim(value, ' ') <> '' AND ok) AS parsed
FROM j
GROUP BY snapshot_date, column_name
"""


def cast_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and parsed column: null, empty, unparsable and parsed values."""
    records = layers.show_records(spark, data_dir)
    judged = JUDGED_DATE_COLUMNS + JUDGED_NUMBER_COLUMNS
    long = records.select(
        "snapshot_date",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in judged]))
        .alias("_v"),
    ).select("snapshot_date", "_v.column_name", "_v.value")
    value = F.col("value")
    is_date = F.col("column_name").isin(*JUDGED_DATE_COLUMNS)
    parses = F.when(is_date, value.rlike(ISO_DATE_TEXT) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()).otherwise(
        F.trim(value).rlike(DECIMAL_TEXT) & F.trim(value).try_cast("double").isNotNull())
    empty = F.trim(value) == ""
    return long.groupBy("snapshot_date", "column_name").agg(
        F.count("*").alias("rows"),
        F.count_if(value.isNull()).alias("null_values"),
        F.count_if(value.isNotNull() & empty).alias("empty_values"),
        F.count_if(value.isNotNull() & ~empty & ~parses).alias("unparsable"),
        F.count_if(value.isNotNull() & ~empty & parses).alias("parsed"),
    )


# The report stated in SQL over the raw records, as an independent check.
LATE_ROWS_REPORT_SQL = """
SELECT snapshot_date,
       count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', snapshot_date, CAST(ingested_at AS DATE)) >= 1) AS late_rows,
       CAST(max(date_diff('day', snapshot_date, CAST(ingested_at AS DATE))) AS INTEGER) AS max_delay_days,
       max(ingested_at) AS last_ingested_at,
       count(DISTINCT id) AS distinct_ids
FROM show_records
GROUP BY snapshot_date
"""


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily snapshot: rows, late rows, greatest delay in days, last landing, distinct ids."""
    records = layers.show_records(spark, data_dir)
    delay = F.datediff(F.to_date("ingested_at"), F.col("snapshot_date"))
    return records.groupBy("snapshot_date").agg(
        F.count("*").alias("rows"),
        F.count_if(delay >= 1).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.countDistinct("id").alias("distinct_ids"),
    )


def normalized_title(col: str) -> F.Column:
    """Title compared for duplicates: trimmed, lower-cased, white-space runs folded to one space."""
    return F.lower(F.trim(F.regexp_replace(col, r"(?U)\s+", " ")))


def show_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of ids that are the same show: shared catalogue reference, or same title, venue and start.

    Each link key joins its ids to the key's least id (a star), never to every
    other id of the group; clusters are the connected components of those links.
    """
    rows = cleaning.valid_shows(layers.latest_show_records(spark, data_dir)).select(
        "id", "external_id", "venue_id", "date_start", "title")
    ext = F.trim("external_id")
    by_ref = rows.where(ext != "").select(F.concat(F.lit("r"), F.col("external_id")).alias("_k"), "id")
    by_show = rows.where(F.col("venue_id") != "").select(
        F.to_json(F.struct("venue_id", "date_start", normalized_title("title").alias("t"))).alias("_k"), "id")
    keyed = by_ref.unionByName(by_show)
    hub = keyed.groupBy("_k").agg(F.min("id").alias("hub"))
    links = keyed.join(hub, "_k").select(F.col("id").alias("src"), F.col("hub").alias("dst"))
    labels = components.connected_components(rows.select(F.col("id").alias("node")), links)
    return labels.select(F.col("node").alias("id"), F.col("component").alias("cluster_id"),
                         F.col("size").alias("cluster_size"))
