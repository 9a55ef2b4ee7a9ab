"""Silver shows checked against the cleaning rules written independently in DuckDB SQL.

Where an id's surviving copies differ the cleaner may keep any of them, so each
Silver row must equal one of its id's surviving copies, and the id sets must match.
"""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from parvis.plans import silver

SURVIVING_SHOW_COPIES_SQL = """
WITH latest AS (
  SELECT * FROM read_parquet('{path}') WHERE snapshot_date = (SELECT max(snapshot_date) FROM read_parquet('{path}'))
), parsed AS (
  SELECT id, external_id, trim(title, ' ') AS title, trim(category, ' ') AS category, venue_id,
         CASE WHEN regexp_full_match(date_start, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN try_strptime(date_start, '%Y-%m-%d')::DATE END AS date_start,
         CASE WHEN regexp_full_match(date_end, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN try_strptime(date_end, '%Y-%m-%d')::DATE END AS date_end,
         time_start,
         CASE WHEN regexp_full_match(trim(duration_minutes, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN trunc(trim(duration_minutes, ' ')::DOUBLE)::INTEGER END AS duration_minutes,
         CASE WHEN regexp_full_match(trim(price_min, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN trim(price_min, ' ')::DOUBLE END AS price_min,
         CASE WHEN regexp_full_match(trim(price_max, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN trim(price_max, ' ')::DOUBLE END AS price_max,
         CASE WHEN regexp_full_match(trim(remaining_seats, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN trunc(trim(remaining_seats, ' ')::DOUBLE)::INTEGER END AS remaining_seats,
         language, pmr_accessible, surtitled
  FROM latest
)
SELECT id, external_id, title, category, venue_id, date_start, date_end, time_start, duration_minutes,
       coalesce(price_min, 0.0), coalesce(price_max, 0.0), coalesce(remaining_seats, 0), language,
       pmr_accessible, surtitled
FROM parsed
WHERE id IS NOT NULL AND title IS NOT NULL AND length(title) > 0 AND date_start IS NOT NULL AND venue_id IS NOT NULL
"""


def _norm(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silver_shows_equal_a_surviving_copy(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    path = os.path.join(data_dir, "show_records.parquet")
    copies = {}
    for row in duckdb.sql(SURVIVING_SHOW_COPIES_SQL.format(path=path)).fetchall():
        copies.setdefault(row[0], set()).add(_norm(row))
    got = [_norm(tuple(r)) for r in silver.shows_clean(spark, data_dir).collect()]
    assert len(got) == len({r[0] for r in got})
    assert {r[0] for r in got} == set(copies)
    for r in got:
        assert r in copies[r[0]], r[0]
