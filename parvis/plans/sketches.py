"""Approximate profiles for planning at scale: distinct counts, quantiles, hot keys.

Each uses a mergeable summary (HyperLogLog++ registers, quantile sketches,
partial counts), combined on the map side, so no column or group is ever
gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parvis.plans import layers

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000

# Default share of all rows from which a venue id counts as a hot key.
HOT_SHARE = 0.01


def approx_distinct_profile(spark: SparkSession, data_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per column of the Bronze show records: approximate distinct non-null values, exact NULLs.

    Values are turned into (column, text) pairs, so one sketch per column is
    merged across tasks; text keeps distinct values distinct for every type used.
    """
    records = layers.show_records(spark, data_dir)
    pairs = records.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in records.columns
    ])).alias("_p")).select("_p.column", "_p.value")
    return pairs.groupBy("column").agg(
        F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("nulls"),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per cleaned category: shows and approximate quartiles of the maximum price."""
    shows = layers.silver_shows(spark, data_dir)
    q = F.percentile_approx("price_max", [0.25, 0.5, 0.75], accuracy)
    return shows.groupBy("category").agg(F.count("*").alias("shows"), q.alias("_q")).select(
        "category", "shows", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def approx_venue_heavy_hitters(spark: SparkSession, data_dir: str, share: float = HOT_SHARE) -> DataFrame:
    """Venue ids (NULL and empty included) holding at least ``share`` of all listing rows.

    Counts are combined on the map side before the shuffle, so a hot key costs
    one partial count per task; the total is a scalar subquery.
    """
    records = layers.show_records(spark, data_dir)
    counts = records.groupBy("venue_id").agg(F.count("*").alias("est_rows"))
    # The row total is a scalar subquery, evaluated once and used as a constant.
    total = records.select(F.count("*")).scalar()
    hot = counts.where(F.col("est_rows") >= F.lit(share) * total)
    return hot.select("venue_id", "est_rows", (F.col("est_rows") / total).alias("est_share"))
