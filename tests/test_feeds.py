"""Feed normalisers on small made-up feed payloads (all records are invented for the tests)."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

from parvis.sources import catalog, geojson, gtfs, osm

FEATURE_SCHEMA = ("source_file string, snapshot_date date, position int, "
                  "geometry struct<type string, coordinates array<double>>, properties string")
DAY = dt.date(2026, 7, 20)


def test_parking_properties_follow_first_present_rule(spark):
    props = [
        {"nom": "", "name": "Parking A", "nb_places": 0, "CAPACITE": "120.7", "tarif_h": "2,5", "ouvert_24h": "0",
         "H24": True, "recharge_electrique": "oui"},
        {"NOM": "Parking B", "ADRESSE": "1 rue", "CAPACITE": "abc", "PMR": 3, "TARIF_H": "1.5", "H24": "false",
         "GESTIONNAIRE": "Cité"},
        {"nom": None, "nb_places": 50, "ouvert_24h": 1, "recharge_electrique": 0},
    ]
    rows = [("doc1", DAY, i, ("Point", [4.8, 43.94, 12.0]), json.dumps(p)) for i, p in enumerate(props)]
    rows.append(("doc1", DAY, 3, None, "not json"))
    df = spark.createDataFrame(rows, FEATURE_SCHEMA)
    out = {r.id: r for r in geojson.normalize_parkings(df).collect()}
    a, b, c, d = out["parking_01"], out["parking_02"], out["parking_03"], out["parking_04"]
    assert a.name == "Parking A" and a.capacity == 120 and a.hourly_rate_eur == 0.0
    assert a.open_24h is False and a.electric_charging is True
    assert (a.lat, a.lon) == (43.94, 4.8)
    assert b.name == "Parking B" and b.address == "1 rue" and b.capacity == 0 and b.pmr_spots == 3
    assert b.hourly_rate_eur == 1.5 and b.open_24h is False and b.operator == "Cité"
    assert c.name == "" and c.capacity == 50 and c.open_24h is True and c.electric_charging is False
    assert d.lat is None and d.name == "" and d.open_24h is False


def _page(crawl, no, events, after="cur", total=None, fetched="2026-07-20 08:00:00"):
    body = {"events": events}
    if after is not None:
        body["after"] = after
    if total is not None:
        body["total"] = total
    return (crawl, no, dt.datetime.fromisoformat(fetched), json.dumps(body))


def _event(i, **extra):
    e = {"id": f"evt_{i:09d}", "title": f"Spectacle {i}", "price_min": 12.0, "remaining_seats": 40,
         "pmr_accessible": True, "language": None}
    e.update(extra)
    return e


PAGE_SCHEMA = "crawl_id bigint, page_no int, fetched_at timestamp_ntz, body string"


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_gtfs_archives_parse_bom_crlf_quotes_and_missing_stops(spark):
    stops = ("﻿stop_id,stop_name,stop_lat,stop_lon,wheelchair_boarding\r\n"
             'S1,"Gare, Nord",43.94,4.80,1\r\n'
             'S2," Le ""Pont"" ",43.95,4.81,\r\n'
             "S3,Loin,44.5,4.80,1\r\n"
             "S4,Vide,,4.80,0\r\n"
             "S5,Faux,abc,4.80,1\r\n")
    archives = [(1, "a.zip", dt.datetime(2026, 7, 1), _zip({"agency.txt": b"x", "stops.txt": stops.encode("utf-8")})),
                (2, "b.zip", dt.datetime(2026, 7, 1), _zip({"agency.txt": b"x"}))]
    df = spark.createDataFrame(archives, "archive_id bigint, file_name string, fetched_at timestamp_ntz, content binary")
    stops_out = {r.id: r for r in gtfs.ingest_bus_stops(df).collect()}
    assert set(stops_out) == {"bus_S1", "bus_S2"}
    assert stops_out["bus_S1"].name == "Gare, Nord" and stops_out["bus_S1"].pmr_accessible is True
    assert stops_out["bus_S2"].name == 'Le "Pont"' and stops_out["bus_S2"].pmr_accessible is False
    assert stops_out["bus_S2"].lines == []
    audit = {r.archive_id: r for r in gtfs.archive_audit(gtfs.raw_stop_rows(df)).collect()}
    assert (audit[1].has_stops, audit[1].stop_rows, audit[1].unparsable, audit[1].outside_box, audit[1].kept) == (
        True, 5, 1, 2, 2)
    assert (audit[2].has_stops, audit[2].stop_rows, audit[2].kept) == (False, 0, 0)


def test_osm_filter_and_normalise(spark):
    schema = ("element_id bigint, element_type string, lat double, lon double, center struct<lat double, lon double>, "
              "tags map<string,string>, snapshot_date date")
    rows = [
        (1, "node", 43.94, 4.80, None, {"amenity": "theatre", "name": " Théâtre A ", "capacity": "85.5",
                                         "wheelchair": "limited", "phone": "", "contact:phone": "04"}, DAY),
        (1, "way", None, None, (43.95, 4.81), {"building": "civic", "name": "Salle"}, DAY),
        (2, "way", None, None, (43.95, 4.81), {"amenity": "cinema", "name": "Ciné"}, DAY),
        (3, "relation", None, None, (43.95, 4.81), {"amenity": "theatre", "name": "R"}, DAY),
        (4, "node", 43.94, 4.80, None, {"amenity": "arts_centre", "name": "\t "}, DAY),
        (5, "node", 0.0, 4.80, None, {"amenity": "theatre", "name": "Zero"}, DAY),
        (6, "node", 43.96, 4.83, None, {"amenity": "cinema", "name": "Bord", "capacity": "1 200"}, DAY),
    ]
    df = spark.createDataFrame(rows, schema)
    kept = sorted((r.element_type, r.element_id) for r in osm.filter_venue_elements(df).collect())
    assert kept == [("node", 1), ("node", 4), ("node", 6), ("way", 1)]
    venues = sorted(osm.ingest_venues(df).collect(), key=lambda r: (r.id, r.type))
    assert [v.id for v in venues] == ["osm_1", "osm_1", "osm_6"]
    a = [v for v in venues if v.type == "theatre"][0]
    assert a.name == "Théâtre A" and a.capacity == 85 and a.pmr_accessible is True and a.phone == "04"
    assert a.city == "Avignon" and a.postal_code == "84000" and a.address == ""
    assert [v for v in venues if v.id == "osm_6"][0].capacity == 0


def test_catalog_picks_first_matching_resource(spark):
    schema = ("dataset_id string, feed string, rank int, title string, "
              "resources array<struct<format string, url string, latest string, original_url string>>")
    rows = [
        ("p1", "parkings", 1, "t", [("CSV", "u0", None, None), ("GeoJSON", None, "l1", None), ("json", "u2", None, None)]),
        ("p2", "parkings", 2, "t", [("geojson", "other", None, None)]),
        ("t2", "transport", 2, "t", [("GTFS", "u", None, None)]),
        ("t1", "transport", 1, "t", [("gtfs-rt", "x", None, None), ("zip", "y", None, None)]),
    ]
    out = {r.feed: r for r in catalog.pick_catalog_resources(spark.createDataFrame(rows, schema)).collect()}
    assert (out["parkings"].dataset_id, out["parkings"].resource_index, out["parkings"].url, out["parkings"].ok) == (
        "p1", 1, "l1", True)
    assert (out["transport"].dataset_id, out["transport"].resource_index, out["transport"].ok) == ("t1", None, False)
