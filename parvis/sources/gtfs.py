"""Transit feed archives (ZIP) → stop rows → Bronze bus stops.

Spark has no ZIP reader, so one small Arrow-batched helper opens each archive
and yields the raw text fields of ``stops.txt``; every rule (coordinates, box,
flags) is then applied by Spark expressions. Archives are spread over tasks,
one archive per row.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parvis.functions.geo import CITY_BOX, in_box
from parvis.functions.text import DECIMAL_TEXT, strip_unicode

STOPS_MEMBER = "stops.txt"

# The unzip helper runs inside tasks: ship this module's code with the task so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Raw stop rows: one per CSV data row, coordinates stripped of surrounding white
# space; archives without stops.txt give one row with has_stops false and no row_no.
RAW_STOP_SCHEMA = (
    "archive_id bigint, file_name string, has_stops boolean, row_no int, stop_id string, "
    "stop_name string, stop_lat string, stop_lon string, wheelchair_boarding string"
)


def _read_stops(content: bytes) -> list[dict] | None:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if STOPS_MEMBER not in archive.namelist():
            return None
        text = archive.read(STOPS_MEMBER).decode("utf-8-sig")
    return list(csv.DictReader(io.StringIO(text, newline="")))


def _explode_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["archive_id", "file_name", "has_stops", "row_no", "stop_id", "stop_name",
            "stop_lat", "stop_lon", "wheelchair_boarding"]
    for batch in batches:
        for archive_id, file_name, content in zip(batch["archive_id"], batch["file_name"], batch["content"]):
            rows = _read_stops(bytes(content))
            out = [] if rows else [(archive_id, file_name, rows is not None, None, None, None, None, None, None)]
            for i, row in enumerate(rows or []):
                lat, lon = row.get("stop_lat"), row.get("stop_lon")
                out.append((archive_id, file_name, True, i + 1, row.get("stop_id"), row.get("stop_name"),
                            lat.strip() if lat else lat, lon.strip() if lon else lon,
                            row.get("wheelchair_boarding")))
            frame = pd.DataFrame(out, columns=cols)
            frame["row_no"] = frame["row_no"].astype("Int32")
            yield frame  # one archive at a time, so that a batch of them is never held unpacked


def raw_stop_rows(archives: DataFrame) -> DataFrame:
    """Raw text of every stops.txt data row, plus a marker row for archives without any."""
    return archives.select("archive_id", "file_name", "content").mapInPandas(_explode_archives, RAW_STOP_SCHEMA)


def _coordinate(text_col: str):
    """Dot-decimal coordinate; blank counts as 0; NULL marks an unparsable value."""
    s = F.col(text_col)
    return F.when(s.isNull() | (s == ""), F.lit(0.0)).when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def parsed_stop_rows(raw: DataFrame, box=CITY_BOX) -> DataFrame:
    """Stop rows with parsed coordinates and the stage at which each is kept or skipped."""
    with_coords = raw.where(F.col("row_no").isNotNull()).withColumns({
        "lat": _coordinate("stop_lat"), "lon": _coordinate("stop_lon"),
    })
    stage = (
        F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("unparsable"))
        .when(~in_box("lat", "lon", box), F.lit("outside_box"))
        .otherwise(F.lit("kept"))
    )
    return with_coords.withColumn("stage", stage)


def normalize_bus_stops(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze bus stops from the kept stop rows; ``keep`` columns ride along."""
    return parsed.where(F.col("stage") == "kept").select(
        *keep, "archive_id",
        F.concat(F.lit("bus_"), F.coalesce("stop_id", F.lit(""))).alias("id"),
        strip_unicode(F.coalesce("stop_name", F.lit(""))).alias("name"),
        "lat", "lon",
        F.array().cast("array<string>").alias("lines"),
        F.coalesce(F.col("wheelchair_boarding") == "1", F.lit(False)).alias("pmr_accessible"),
        F.lit(False).alias("shelter"),
        F.lit(False).alias("real_time_display"),
    )


def ingest_bus_stops(archives: DataFrame, box=CITY_BOX) -> DataFrame:
    return normalize_bus_stops(parsed_stop_rows(raw_stop_rows(archives), box))


def archive_audit(raw: DataFrame, box=CITY_BOX) -> DataFrame:
    """Per archive: has stops.txt, data rows, and how many were skipped, outside or kept."""
    marks = raw.select("archive_id", "file_name", "has_stops").distinct()
    stages = parsed_stop_rows(raw, box).groupBy("archive_id").agg(
        F.count("*").alias("stop_rows"),
        F.count_if(F.col("stage") == "unparsable").alias("unparsable"),
        F.count_if(F.col("stage") == "outside_box").alias("outside_box"),
        F.count_if(F.col("stage") == "kept").alias("kept"),
    )
    return marks.join(stages, "archive_id", "left").select(
        "archive_id", "file_name", "has_stops",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["stop_rows", "unparsable", "outside_box", "kept"]],
    )
