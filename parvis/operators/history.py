"""Snapshot-to-snapshot comparisons and versioned (slowly changing) dimensions.

Every snapshot date is paired with the one before it through a small table of
distinct dates, so consecutive snapshots are compared with one keyed join per
table, not one job per date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parvis.functions.geo import haversine_m


def date_steps(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """date, prev_date, next_date over the distinct dates present.

    The distinct dates are one row per snapshot, so the ordering window runs on
    a table whose size is the number of snapshots, not the number of rows.
    """
    dates = df.select(F.col(date_col).alias("date")).distinct()
    w = Window.orderBy("date")
    return dates.select("date", F.lag("date").over(w).alias("prev_date"), F.lead("date").over(w).alias("next_date"))


def change_feed(
    versions: DataFrame, keys: Sequence[str], removed_label: str, date_col: str = "snapshot_date",
    dates: DataFrame | None = None,
) -> DataFrame:
    """Per date but the first and key present at that date or the one before: the change.

    'new' (only now), ``removed_label`` (only before), 'changed' (some column
    differs, NULL equal to NULL) or 'unchanged'. ``dates`` (a ``date_col``
    column) lists every snapshot, including one whose rows all failed
    cleaning; by default the dates present in ``versions``.
    """
    keys = list(keys)
    rest = [c for c in versions.columns if c not in keys and c != date_col]
    steps = date_steps(versions if dates is None else dates, date_col)
    # Each version is read once and emitted twice: as "now" at its own date and
    # as "before" at the next snapshot date; one grouped pass then compares them.
    row = F.struct(*rest)
    tagged = versions.join(steps.select(F.col("date").alias(date_col), "next_date"), date_col).select(
        *keys, F.explode(F.array(
            F.struct(F.col(date_col).alias("_d"), row.alias("_now"), F.lit(None).cast(row_type(versions, rest))
                     .alias("_before")),
            F.struct(F.col("next_date").alias("_d"), F.lit(None).cast(row_type(versions, rest)).alias("_now"),
                     row.alias("_before")),
        )).alias("_t"))
    compared = tagged.where(F.col("_t._d").isNotNull()).groupBy(F.col("_t._d").alias("_d"), *keys).agg(
        F.max("_t._now").alias("_now"), F.max("_t._before").alias("_before"))
    later_dates = steps.where(F.col("prev_date").isNotNull()).select(F.col("date").alias("_d"))
    change = (
        F.when(F.col("_before").isNull(), F.lit("new"))
        .when(F.col("_now").isNull(), F.lit(removed_label))
        .when(F.col("_now").eqNullSafe(F.col("_before")), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    # The first date has nothing before it and is left out.
    return compared.join(later_dates, "_d", "left_semi").select(
        F.col("_d").alias(date_col), *keys, change.alias("change"))


def row_type(df: DataFrame, cols: Sequence[str]) -> str:
    """DDL of the struct of ``cols`` of ``df``."""
    fields = {f.name: f for f in df.schema.fields}
    return "struct<" + ", ".join(f"`{c}`: {fields[c].dataType.simpleString()}" for c in cols) + ">"


def version_runs(versions: DataFrame, key: str, date_col: str = "snapshot_date",
                 dates: DataFrame | None = None) -> DataFrame:
    """Versioned dimension: one row per key and run of consecutive dates with identical rows.

    valid_from is the run's first date, valid_to the next date after the run
    (NULL when the run reaches the latest date), is_current when valid_to is NULL.
    A key that vanishes and returns starts a new run. ``dates`` lists every
    snapshot (by default the dates present in ``versions``).
    """
    rest = [c for c in versions.columns if c not in (key, date_col)]
    steps = date_steps(versions if dates is None else dates, date_col)
    rows = versions.select(key, date_col, F.struct(*rest).alias("_row")).join(
        steps.withColumnRenamed("date", date_col), date_col)
    before = versions.select(key, F.col(date_col).alias("prev_date"), F.struct(*rest).alias("_prev_row"))
    judged = rows.join(before, [key, "prev_date"], "left")
    start = F.col("_prev_row").isNull() | ~F.col("_row").eqNullSafe(F.col("_prev_row"))
    # One row per key and snapshot: this window holds a key's snapshots, few per key.
    w = Window.partitionBy(key).orderBy(date_col)
    runs = judged.withColumn("_run", F.sum(start.cast("int")).over(w))
    grouped = runs.groupBy(key, "_run").agg(
        F.min(date_col).alias("valid_from"),
        F.min_by("_row", date_col).alias("_row"),
        F.max(date_col).alias("_last"),
    )
    # valid_to is the next snapshot after the run's last date.
    ends = grouped.join(steps.select(F.col("date").alias("_last"), F.col("next_date").alias("_after")), "_last")
    return ends.select(
        key, "valid_from", F.col("_after").alias("valid_to"), F.col("_after").isNull().alias("is_current"),
        *[F.col(f"_row.{c}").alias(c) for c in rest],
    )


def apply_extract(history: DataFrame, extract: DataFrame, key: str, extract_date) -> DataFrame:
    """Merge one dated extract into a stored versioned dimension.

    Current versions whose row is unchanged stay open; changed or vanished ones
    close at the extract date and changed or new keys open a version there.
    An extract not newer than the history's latest date changes nothing.
    """
    rest = [c for c in extract.columns if c != key]
    latest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if latest is not None and extract_date <= latest:
        return history
    day = F.lit(extract_date).cast("date")
    current = history.where(F.col("valid_to").isNull())
    closed = history.where(F.col("valid_to").isNotNull())
    cur = current.select(key, F.struct(*rest).alias("_old"), "valid_from")
    new = extract.select(key, F.struct(*rest).alias("_new"))
    joined = cur.join(new, key, "full_outer")
    keep_open = joined.where(F.col("_old").isNotNull() & F.col("_old").eqNullSafe(F.col("_new")))
    unchanged = keep_open.select(key, "valid_from", F.lit(None).cast("date").alias("valid_to"),
                                 F.lit(True).alias("is_current"), *[F.col(f"_old.{c}").alias(c) for c in rest])
    ending = joined.where(F.col("_old").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))).select(
        key, "valid_from", day.alias("valid_to"), F.lit(False).alias("is_current"),
        *[F.col(f"_old.{c}").alias(c) for c in rest])
    opening = joined.where(F.col("_new").isNotNull() & ~F.col("_new").eqNullSafe(F.col("_old"))).select(
        key, day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
        *[F.col(f"_new.{c}").alias(c) for c in rest])
    cols = [key, "valid_from", "valid_to", "is_current", *rest]
    return closed.select(*cols).unionByName(unchanged).unionByName(ending).unionByName(opening)


def venue_impact(before: DataFrame, now: DataFrame, shows: DataFrame) -> DataFrame:
    """Shows at venues that vanished, moved or changed accessibility between two extracts.

    ``before`` and ``now`` are Silver venues of the two extracts, ``shows`` the
    Silver shows. One row per show at a changed venue: id, title, venue_id,
    change, moved_m, access_before, access_after.
    """
    b = before.select(F.col("id").alias("venue_id"), F.col("lat").alias("lat0"), F.col("lon").alias("lon0"),
                      F.col("pmr_accessible").alias("access_before"))
    n = now.select(F.col("id").alias("venue_id"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"),
                   F.col("pmr_accessible").alias("access_after"), F.lit(True).alias("_present"))
    pairs = b.join(n, "venue_id", "left").withColumn("moved_m", haversine_m("lat0", "lon0", "lat1", "lon1"))
    moved = F.coalesce(F.col("moved_m") > 0, F.lit(False))
    access = ~F.col("access_before").eqNullSafe(F.col("access_after"))
    change = (
        F.when(F.col("_present").isNull(), F.lit("removed"))
        .when(moved & access, F.lit("moved_and_access_changed"))
        .when(moved, F.lit("moved"))
        .when(access, F.lit("access_changed"))
    )
    changed = pairs.withColumn("change", change).where(F.col("change").isNotNull())
    return shows.select("id", "title", "venue_id").join(changed, "venue_id").select(
        "id", "title", "venue_id", "change", "moved_m", "access_before", "access_after")
