"""Failure paths the jobs promise: missing snapshots and tables, fetch failure without fallback."""

from __future__ import annotations

import os

import pytest

from parvis.plans import silver
from parvis.session import MissingInputError

RECORD_SCHEMA = (
    "id string, external_id string, title string, description string, category string, venue_id string, "
    "date_start string, date_end string, time_start string, duration_minutes string, price_min string, "
    "price_max string, remaining_seats string, language string, pmr_accessible boolean, surtitled boolean, "
    "snapshot_date date, ingested_at timestamp_ntz"
)


def test_gold_build_names_a_missing_silver_table(spark, scratch):
    with pytest.raises(MissingInputError) as err:
        silver.run_enrich(spark, os.path.join(scratch, "silver"), os.path.join(scratch, "gold"))
    assert err.value.source == "events"
