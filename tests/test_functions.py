"""Column expressions: parsing, trimming, box test and great-circle distance."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from parvis.functions import geo, text


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_decimal_accepts_only_dot_decimal(spark):
    got = _one(spark, ["12", " 12.5 ", "-3", ".5", "12,5", "1 200", "gratuit", "", None, "1e3", "N/A"],
               text.parse_decimal("v"))
    assert got == [12.0, 12.5, -3.0, 0.5, None, None, None, None, None, None, None]


def test_parse_int_truncates_toward_zero(spark):
    got = _one(spark, ["90.5", "-2.7", "75.0", "1h30", "99999999999"], text.parse_int_truncated("v"))
    assert got == [90, -2, 75, None, None]


def test_parse_iso_date_needs_exact_real_dates(spark):
    got = _one(spark, ["2026-07-05", "2026-7-5", "05/07/2026", "2026-02-30", " 2026-07-05", None],
               text.parse_iso_date("v"))
    assert [str(g) if g else None for g in got] == ["2026-07-05", None, None, None, None, None]


def test_strip_unicode_removes_all_white_space(spark):
    got = _one(spark, ["\t Nom  ", "　x ", "plain", None], text.strip_unicode("v"))
    assert got == ["Nom", "x", "plain", None]


def test_blank_tests(spark):
    values = [None, "", "   ", "\t", "a"]
    assert _one(spark, values, text.is_blank("v")) == [True, True, True, False, False]
    assert _one(spark, values, text.is_blank_unicode("v")) == [True, True, True, True, False]


def test_in_box_includes_bounds_and_rejects_null_and_nan(spark):
    rows = [(43.92, 4.79), (43.96, 4.83), (43.9600001, 4.8), (None, 4.8), (float("nan"), 4.8)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    assert [r[0] for r in df.select(geo.in_box("lat", "lon")).collect()] == [True, True, False, False, False]


def _distance(spark, a, b):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "la double, lo double, lb double, lob double")
    return df.select(geo.haversine_m("la", "lo", "lb", "lob")).first()[0]


def test_haversine_known_distances(spark):
    assert _distance(spark, (43.9515, 4.8056), (43.9515, 4.8056)) == pytest.approx(0.0, abs=1e-6)
    d = _distance(spark, (43.9515, 4.8056), (43.9416, 4.8091))
    assert d == pytest.approx(1135.93, abs=0.01)
    assert _distance(spark, (43.9416, 4.8091), (43.9515, 4.8056)) == pytest.approx(d, abs=1e-3)
    assert _distance(spark, (43.95, 4.8), (43.951, 4.8)) == pytest.approx(111.19, abs=0.01)


def test_haversine_antipodes_and_null(spark):
    half = math.pi * geo.EARTH_RADIUS_M
    assert _distance(spark, (0.0, 0.0), (0.0, 180.0)) == pytest.approx(half, rel=1e-9)
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "la double, lo double, lb double, lob double")
    assert df.select(geo.haversine_m("la", "lo", "lb", "lob")).first()[0] is None


def test_numbers_are_written_without_exponent(spark):
    want = {1.5e7: "15000000.0", 12345678.25: "12345678.25", -1.0e22: "-1" + "0" * 22 + ".0", 1.25e-4: "0.000125",
            -1e-10: "-0.0000000001", 0.0: "0.0", 12.0: "12.0", 0.001: "0.001"}
    rows = spark.createDataFrame([(x,) for x in [*want, None]], "x double")
    assert {r.x: r.text for r in rows.select("x", text.without_exponent(F.col("x").cast("string")).alias("text")).collect()} == want | {None: None}
