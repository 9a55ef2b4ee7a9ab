"""Venues and bus stops from a few elements and archives, against the records they should give."""

from __future__ import annotations

import io
import zipfile

from parvis.sources import gtfs, osm

ELEMENTS = "element_id long, element_type string, lat double, lon double, center struct<lat: double, lon: double>, tags map<string, string>"
INSIDE = (43.94, 4.81)


def _archive(**members: str) -> bytearray:
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        for name, text in members.items():
            z.writestr(f"{name}.txt", text)
    return bytearray(packed.getvalue())


def _venues(spark, *elements):
    return {tuple(r) for r in osm.ingest_venues(spark.createDataFrame(list(elements), ELEMENTS)).collect()}


def test_venue_records(spark):
    full = {"amenity": "theatre", "name": "\t Le Chien ", "addr:street": "rue A", "addr:city": "Villeneuve", "addr:postcode": "30400",
            "capacity": " 85.5 ", "wheelchair": "limited", "phone": "", "contact:phone": "04", "website": "w", "contact:website": "x"}
    assert _venues(
        spark,
        (1, "node", *INSIDE, None, full),
        (1, "way", None, None, INSIDE, {"building": "civic", "name": "Hall", "capacity": "~300", "wheelchair": "Yes"}),
        (2, "node", 43.96, 4.79, None, {"amenity": "cinema", "name": "Edge"}),
    ) == {
        ("osm_1", "Le Chien", "rue A", "Villeneuve", "30400", *INSIDE, "theatre", 85, True, 0, "04", "w"),
        ("osm_1", "Hall", "", "Avignon", "84000", *INSIDE, "theatre", 0, False, 0, None, None),
        ("osm_2", "Edge", "", "Avignon", "84000", 43.96, 4.79, "cinema", 0, False, 0, None, None),
    }


def test_elements_that_are_no_venues(spark):
    named = {"name": "N"}
    assert _venues(
        spark,
        (1, "way", None, None, INSIDE, named | {"amenity": "cinema"}),
        (2, "node", *INSIDE, None, named | {"building": "civic"}),
        (3, "relation", None, None, INSIDE, named | {"amenity": "theatre"}),
        (4, "node", 43.9601, 4.81, None, named | {"amenity": "theatre"}),
        (5, "way", *INSIDE, None, named | {"amenity": "theatre"}),
        (6, "node", *INSIDE, None, {"amenity": "theatre", "name": " \t"}),
        (7, "node", *INSIDE, None, {"amenity": "theatre"}),
        (8, "node", *INSIDE, None, None),
    ) == set()


def test_bus_stop_records(spark):
    quoted = ("\ufeffstop_id,stop_name,stop_lat,stop_lon,wheelchair_boarding\r\n"
              '7," Gare, ""Centre"" ",43.94,4.81,1\r\n'
              "8,Far,44.5,4.81,1\r\n"
              "9,Unreadable,north,4.81,1\r\n"
              "10,Blank,,4.81,1\r\n"
              "11,Edge,43.92,4.83,2\r\n")
    plain = "stop_id,stop_name,stop_lat,stop_lon\n7,Gare,43.94,4.81\n"
    archives = spark.createDataFrame(
        [(1, "a.zip", _archive(stops=quoted)), (2, "b.zip", _archive(stops=plain)), (3, "c.zip", _archive(agency="x"))],
        "archive_id long, file_name string, content binary")
    rest = ([], False, False, False)
    assert sorted(map(tuple, gtfs.ingest_bus_stops(archives).collect())) == [
        (1, "bus_11", "Edge", 43.92, 4.83, *rest),
        (1, "bus_7", 'Gare, "Centre"', 43.94, 4.81, [], True, False, False),
        (2, "bus_7", "Gare", 43.94, 4.81, *rest),
    ]
