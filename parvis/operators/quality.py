"""Data-quality checks that return violation and count tables instead of raising."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parvis.session import MissingInputError


def repeated_values(df: DataFrame, entity: str, keys: Sequence[str]) -> DataFrame:
    """entity, key_column, value, n for every non-NULL key value held by two or more rows."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("key_column"), F.col(k).cast("string").alias("value")) for k in keys
    ])).alias("_k")).select("_k.*").where(F.col("value").isNotNull())
    counted = long.groupBy("key_column", "value").agg(F.count("*").alias("n")).where(F.col("n") >= 2)
    return counted.select(F.lit(entity).alias("entity"), "key_column", "value", "n")


def missing_counts(df: DataFrame, entity: str, fields: Sequence[str]) -> DataFrame:
    """entity, field, missing (NULL rows), rows — one aggregation pass over the table."""
    agg = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(f).isNull()).alias(f) for f in fields])
    stacked = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("missing")) for f in fields
    ])).alias("_m"))
    return stacked.select(F.lit(entity).alias("entity"), "_m.field", "_m.missing", F.col("_rows").alias("rows"))


def rule_violations(df: DataFrame, entity: str, rules: dict[str, Column]) -> DataFrame:
    """entity, rule, violations (condition false or NULL), rows — one aggregation pass."""
    agg = df.agg(F.count("*").alias("_rows"),
                 *[F.count_if(~F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    stacked = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations")) for name in rules
    ])).alias("_r"))
    return stacked.select(F.lit(entity).alias("entity"), "_r.rule", "_r.violations", F.col("_rows").alias("rows"))


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, keep: Sequence[str]) -> DataFrame:
    """Child rows whose non-empty key matches no parent key (anti join)."""
    live = child.where(F.col(child_key).isNotNull() & (F.col(child_key) != ""))
    p = parent.select(F.col(parent_key).alias("_pk"))
    return live.join(p, live[child_key] == p["_pk"], "left_anti").select(*keep)


def batch_validation(raw: DataFrame, column: str) -> DataFrame:
    """One row judging a batch of JSON items held as text: items, non_objects, ok.

    A batch passes when it holds at least one item and every item is a JSON
    object; each item is parsed once as a VARIANT to tell its kind.
    """
    kind = F.upper(F.schema_of_variant(F.try_parse_json(column)))
    judged = raw.agg(
        F.count("*").alias("items"),
        F.count_if(~F.coalesce(kind.startswith("OBJECT"), F.lit(False))).alias("non_objects"),
    )
    return judged.withColumn("ok", (F.col("items") > 0) & (F.col("non_objects") == 0))


def validate_batch(raw: DataFrame, column: str, source: str) -> None:
    """Raise naming ``source`` when a batch is empty or holds anything but JSON objects."""
    row = batch_validation(raw, column).first()
    if not row["ok"]:
        raise MissingInputError(source, f"invalid batch: {row['items']} items, {row['non_objects']} not objects")
