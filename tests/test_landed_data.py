"""New files are seen in the same session, tables may be folders, and odd values survive."""

from __future__ import annotations

import csv
import datetime
import glob
import io
import zipfile

from pyspark.sql import functions as F

from parvis.functions.text import DECIMAL_TEXT
from parvis.operators import components, graph, history
from parvis.sources import gtfs, storage


def test_archive_with_a_header_only_is_audited(spark):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("stops.txt", "stop_id,stop_name,stop_lat,stop_lon\n")
    raw = gtfs.raw_stop_rows(spark.createDataFrame([(1, "a.zip", bytearray(packed.getvalue()))], "archive_id long, file_name string, content binary"))
    assert [tuple(r) for r in gtfs.archive_audit(raw).collect()] == [(1, "a.zip", True, 0, 0, 0, 0)]


def test_csv_keeps_spaces_and_quotes(spark, scratch):
    values = ["fr ", ' say "hi" ', "a,b", ""]
    storage.write_csv(spark.createDataFrame([(v,) for v in values], "v string").coalesce(1), f"{scratch}/c")
    with open(glob.glob(f"{scratch}/c/part-*")[0], encoding="utf-8", newline="") as f:
        assert [r[0] for r in csv.reader(f)] == ["v", *values]


def test_an_older_extract_applied_again_changes_nothing(spark):
    day = lambda n: datetime.date(2026, 7, n)
    extract = lambda *rows: spark.createDataFrame(list(rows), "id string, name string")
    stored = spark.createDataFrame([], "id string, valid_from date, valid_to date, is_current boolean, name string")
    first, second = extract(("a", "x"), ("b", "y")), extract(("a", "x"))
    for rows, n in ((first, 1), (second, 2)):
        stored = history.apply_extract(stored, rows, "id", day(n))
    assert sorted(history.apply_extract(stored, first, "id", day(1)).collect()) == sorted(stored.collect())


def test_dangling_edges_link_nothing(spark):
    nodes = spark.createDataFrame([("Venue", "v"), ("Parking", "v")], "label string, id string")
    edges = spark.createDataFrame([("v", "nowhere")], "src string, dst string")
    got = graph.component_labels(nodes, edges, components.connected_components).collect()
    assert [r["size"] for r in got] == [1, 1]


def test_a_number_before_a_line_break_is_no_number(spark):
    got = spark.createDataFrame([("12",), ("12\n",)], "v string").select(F.col("v").rlike(DECIMAL_TEXT)).collect()
    assert [r[0] for r in got] == [True, False]
