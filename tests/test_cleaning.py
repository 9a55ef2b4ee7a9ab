"""Cleaners on small hand-built Bronze rows, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parvis.operators import cleaning

SHOW_SCHEMA = (
    "id string, external_id string, title string, description string, category string, venue_id string, "
    "date_start string, date_end string, time_start string, duration_minutes string, price_min string, "
    "price_max string, remaining_seats string, language string, pmr_accessible boolean, surtitled boolean"
)


def _show(id_, title="Pièce", date_start="2026-07-10", venue="osm_1", price_min="10", seats="100", **kw):
    row = dict(id=id_, external_id=f"FA-{id_}", title=title, description="d", category=" Danse ", venue_id=venue,
               date_start=date_start, date_end=kw.get("date_end", "2026-07-12"), time_start="20:30",
               duration_minutes=kw.get("duration", "90.5"), price_min=price_min, price_max=kw.get("price_max", "20"),
               remaining_seats=seats, language=None, pmr_accessible=True, surtitled=None)
    return tuple(row[c.split()[0]] for c in SHOW_SCHEMA.split(", "))


def test_clean_shows_filters_parses_fills_and_dedups(spark):
    rows = [
        _show("a"),
        _show("a"),                               # exact repeat
        _show(None),                              # null id
        _show("b", title="   "),                  # blank title
        _show("c", date_start="2026-7-10"),       # unparsable start date
        _show("d", venue=None),                   # null venue
        _show("e", venue="", price_min="gratuit", seats="1 200"),
        _show("f", title="  Titre  ", price_min=None, price_max=None, seats=None, date_end=None, duration="abc"),
    ]
    df = spark.createDataFrame(rows, SHOW_SCHEMA)
    out = {r.id: r for r in cleaning.clean_shows(df).collect()}
    assert set(out) == {"a", "e", "f"}
    assert out["a"].category == "Danse" and out["a"].duration_minutes == 90
    assert out["a"].date_start == dt.date(2026, 7, 10)
    assert out["e"].venue_id == "" and out["e"].price_min == 0.0 and out["e"].remaining_seats == 0
    assert out["f"].title == "Titre" and out["f"].price_max == 0.0 and out["f"].date_end is None
    assert out["f"].duration_minutes is None
    assert cleaning.clean_shows(df).columns == cleaning.SHOW_COLUMNS


def test_dedup_is_deterministic_and_independent_of_partitioning(spark):
    rows = [_show("x", seats=str(s)) for s in (5, 3, 9)] + [_show("y")]
    df = spark.createDataFrame(rows, SHOW_SCHEMA)
    one = sorted(cleaning.clean_shows(df.repartition(1)).collect())
    many = sorted(cleaning.clean_shows(df.repartition(7)).collect())
    assert one == many and len(one) == 2


def test_clean_shows_is_idempotent_on_its_output(spark):
    df = spark.createDataFrame([_show("a"), _show("b", title="T")], SHOW_SCHEMA)
    first = cleaning.clean_shows(df)
    as_text = first.select(*[F.col(c).cast("string").alias(c) if c not in ("pmr_accessible", "surtitled") else c
                             for c in first.columns]).withColumn("description", F.lit(None).cast("string"))
    again = cleaning.clean_shows(as_text)
    assert sorted(first.collect()) == sorted(again.collect())


VENUE_SCHEMA = ("id string, name string, address string, city string, postal_code string, lat double, lon double, "
                "type string, capacity int, pmr_accessible boolean, pmr_spots int, phone string, website string")


def test_clean_venues_box_defaults_and_trim(spark):
    rows = [
        ("osm_1", "  Théâtre  ", "", None, None, 43.92, 4.79, "theatre", None, True, None, None, None),
        ("osm_2", "Out", "", "Avignon", "84000", 43.97, 4.80, "theatre", 10, False, 0, None, None),
        ("osm_3", "\t", "", "Avignon", "84000", 43.94, 4.80, "theatre", 10, False, 0, None, None),
        (None, "No id", "", "Avignon", "84000", 43.94, 4.80, "theatre", 10, False, 0, None, None),
        ("osm_4", "Edge", "", "Avignon", "84000", 43.96, 4.83, "cinema", 5, False, 0, "", None),
    ]
    out = {r.id: r for r in cleaning.clean_venues(spark.createDataFrame(rows, VENUE_SCHEMA)).collect()}
    assert set(out) == {"osm_1", "osm_4"}
    assert out["osm_1"].name == "Théâtre" and out["osm_1"].city == "Avignon"
    assert out["osm_1"].postal_code == "84000" and out["osm_1"].capacity == 0 and out["osm_1"].pmr_spots == 0
    assert out["osm_4"].phone == ""


def test_clean_bike_stations_derives_missing_docks(spark):
    schema = ("id string, name string, lat double, lon double, capacity int, available_bikes int, "
              "available_docks int, pmr_accessible boolean, network string")
    rows = [("velo_01", "A", 43.94, 4.80, 20, 5, None, False, "Vélopop"),
            ("velo_02", "B", 43.94, 4.80, 20, 5, 3, False, "Vélopop"),
            ("velo_03", "C", 43.94, 4.80, None, 5, None, False, "Vélopop")]
    out = {r.id: r for r in cleaning.clean_bike_stations(spark.createDataFrame(rows, schema)).collect()}
    assert out["velo_01"].available_docks == 15
    assert out["velo_02"].available_docks == 3
    assert out["velo_03"].available_docks is None
    assert cleaning.clean_bike_stations(spark.createDataFrame(rows, schema)).columns == cleaning.BIKE_STATION_COLUMNS


def test_clean_parkings_accepts_either_rate_name(spark):
    with_eur = spark.createDataFrame([("f1", "parking_01", "P", 43.94, 4.80, None, None, True, 2)],
                                     "source_file string, id string, name string, lat double, lon double, "
                                     "capacity int, hourly_rate_eur double, open_24h boolean, pmr_spots int")
    with_rate = spark.createDataFrame([("parking_01", "P", 43.94, 4.80, 10, 1.5, True, 2, "ouvrage")],
                                      "id string, name string, lat double, lon double, capacity int, "
                                      "hourly_rate double, open_24h boolean, pmr_spots int, type string")
    a = cleaning.clean_parkings(with_eur).first()
    b = cleaning.clean_parkings(with_rate).first()
    assert a.capacity == 0 and a.hourly_rate == 0.0 and a.type is None
    assert b.hourly_rate == 1.5 and b.type == "ouvrage" and b.source_file is None


def test_enrichment_keeps_every_show_once(spark, sf001):
    from parvis.operators import enrich
    from parvis.plans import layers

    shows = layers.silver_shows(spark, sf001)
    venues = layers.silver_venues(spark, sf001)
    enriched = enrich.enrich_shows(shows, venues)
    assert enriched.count() == shows.count()
    assert enriched.select("id").distinct().count() == shows.count()
    venue_ids = {r.id for r in venues.collect()}
    for r in enriched.collect():
        if r.venue_id in venue_ids:
            assert r.venue_name is not None
        else:
            assert (r.venue_name, r.venue_address, r.venue_lat, r.venue_lon, r.venue_pmr_accessible,
                    r.venue_capacity) == (None,) * 6


def test_dedup_of_a_hot_key_combines_before_the_shuffle(spark):
    # Made-up rows: one id holds a third of all rows.
    rows = [(f"s{i % 2000}" if i % 3 else "hot", f"t{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "id string, title string").repartition(8)
    deduped = cleaning.dedup_by_key(df, ["id"])
    plan = deduped._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan
    assert plan.index("partial_min") > plan.index("Exchange hashpartitioning(id")
    out = {r.id: r.title for r in deduped.collect()}
    assert len(out) == 2001 and out["hot"] == min(t for i, t in rows if i == "hot")
