"""Open-data catalogue entries → the download URL each ingest job fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Feeds whose URL comes from the catalogue, and the resource formats each accepts.
PARKINGS_FEED = "parkings"
TRANSPORT_FEED = "transport"
PARKING_FORMATS = ["geojson", "json"]
TRANSIT_FORMATS = ["gtfs"]


def _pick(datasets: DataFrame, feed: str, formats: list[str], url_cols: list[str], rank_filter) -> DataFrame:
    candidates = datasets.where((F.col("feed") == feed) & rank_filter)
    # The consulted dataset is the single least-ranked one; one row at most survives.
    chosen = candidates.groupBy().agg(F.min(F.struct("rank", "dataset_id", "resources")).alias("_d"))
    indexed = chosen.select(
        F.col("_d.dataset_id").alias("dataset_id"),
        F.filter(
            F.transform("_d.resources", lambda r, i: F.struct(i.alias("i"), r.alias("r"))),
            lambda e: F.lower(e["r"]["format"]).isin(*formats),
        ).alias("_m"),
    )
    first = F.get("_m", 0)
    url = F.coalesce(*[first["r"][c] for c in url_cols])
    return indexed.select(
        F.lit(feed).alias("feed"),
        "dataset_id",
        first["i"].cast("int").alias("resource_index"),
        url.alias("url"),
        url.isNotNull().alias("ok"),
    )


def pick_catalog_resources(datasets: DataFrame) -> DataFrame:
    """Per feed (parkings, transport): consulted dataset, chosen resource, URL, ok.

    Parkings consult the dataset ranked 1 and take its first GeoJSON or JSON
    resource's ``url``, else ``latest``; transport consults its least-ranked
    dataset and takes the first GTFS resource's ``original_url``, else ``url``.
    """
    parkings = _pick(datasets, PARKINGS_FEED, PARKING_FORMATS, ["url", "latest"], F.col("rank") == 1)
    transport = _pick(datasets, TRANSPORT_FEED, TRANSIT_FORMATS, ["original_url", "url"], F.lit(True))
    return parkings.unionByName(transport)
