"""Ordered-sequence helpers for per-key time series that stay parallel under skew.

A plain window over one key (say, a bike station) sends all of that key's rows
to one task. These helpers window over (key, time bucket) instead and stitch
bucket boundaries together with a second window over per-bucket summaries,
which hold one row per bucket. A key with a third of all rows is thus spread
over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<value>`` columns: the values of the preceding row of the same key.

    ``bucket`` must not decrease along ``order`` (for example the day of a
    timestamp that leads the order). The first row of a key gets NULLs.
    """
    keys, order, values = list(keys), list(order), list(values)
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    row = F.struct(*[F.col(v).alias(v) for v in values])
    b = b.withColumns({"_inner_prev": F.lag(row).over(inner), "_first": F.row_number().over(inner) == 1})
    last = b.groupBy(*keys, "_bucket").agg(
        F.max_by(row, F.struct(*order)).alias("_last"))
    outer = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.select(*keys, "_bucket", F.lag("_last").over(outer).alias("_carry"))
    joined = b.join(carried, [*keys, "_bucket"], "left")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_inner_prev"))
    out = joined.withColumn("_prev", prev)
    return out.select(*df.columns, *[F.col(f"_prev.{v}").alias(f"{prefix}{v}") for v in values])


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, name: str = "pos") -> DataFrame:
    """Add the 1-based position of each row within its key along ``order``.

    Positions inside a bucket come from a row number; each bucket's offset is
    the running row count of the key's earlier buckets.
    """
    keys, order = list(keys), list(order)
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = b.withColumn("_in", F.row_number().over(inner))
    sizes = b.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = b.join(offsets, [*keys, "_bucket"])
    return joined.select(*df.columns, (F.col("_off") + F.col("_in")).alias(name))


def with_running_max(df: DataFrame, order: str, value: str, bucket: Column, name: str) -> DataFrame:
    """Add the greatest ``value`` over all rows with a strictly smaller ``order`` (NULL for none).

    ``order`` must be unique per row and ``bucket`` must not decrease along it.
    """
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_inner", F.max(value).over(inner))
    tops = b.groupBy("_bucket").agg(F.max(value).alias("_top"))
    # One row per bucket: this ordering window holds as many rows as there are buckets.
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select("_bucket", F.max("_top").over(earlier).alias("_carry"))
    joined = b.join(F.broadcast(carry), "_bucket")
    return joined.select(*df.columns, F.greatest("_inner", "_carry").alias(name))


def with_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, bucket: Column, name: str) -> DataFrame:
    """Add the last ``value`` that isn't null among the rows of the same key up to and including this one.

    ``bucket`` must not decrease along ``order``. Rows equal in ``order`` may take each other's value.
    """
    keys, order = list(keys), list(order)
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lasts = b.where(F.col(value).isNotNull()).groupBy(*keys, "_bucket").agg(F.max_by(value, F.struct(*order)).alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = b.select(*keys, "_bucket").distinct().join(lasts, [*keys, "_bucket"], "left")
    carried = buckets.withColumn("_carry", F.last("_last", ignorenulls=True).over(before)).drop("_last")
    joined = b.withColumn("_inner", F.last(value, ignorenulls=True).over(inner)).join(carried, [*keys, "_bucket"])
    return joined.select(*df.columns, F.coalesce("_inner", "_carry").alias(name))
