"""GeoJSON parking features → Bronze parking records.

Publishers spell the same property differently (``nom``/``NOM``/``name``...).
The properties object is parsed once into a VARIANT, so each spelling is
looked up exactly and a JSON ``0`` stays distinguishable from ``"0"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parvis.functions.text import DECIMAL_TEXT, sql_string

PARKING_BRONZE_COLUMNS = [
    "source_file", "id", "name", "address", "lat", "lon", "capacity", "pmr_spots",
    "hourly_rate_eur", "open_24h", "operator", "electric_charging",
]

# Property spellings accepted for each field, in the order they are tried.
NAME_KEYS = ["nom", "name", "NOM"]
ADDRESS_KEYS = ["adresse", "ADRESSE"]
CAPACITY_KEYS = ["nb_places", "CAPACITE"]
PMR_KEYS = ["nb_pmr", "PMR"]
RATE_KEYS = ["tarif_h", "TARIF_H"]
OPEN_24H_KEYS = ["ouvert_24h", "H24"]
OPERATOR_KEYS = ["gestionnaire", "GESTIONNAIRE"]
CHARGING_KEYS = ["recharge_electrique"]

# Texts read as true and as false (compared lower-cased); other non-empty text is true.
TRUE_TEXTS = ["true", "1", "oui", "yes"]
FALSE_TEXTS = ["", "0", "false", "non", "no"]


NUMBER_KINDS = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def _kind_sql(v: str) -> str:
    return f"upper(schema_of_variant({v}))"


def present_sql(v: str) -> str:
    """SQL of Python truthiness of a JSON value: not null, '', 0 or false."""
    k = _kind_sql(v)
    return (
        f"coalesce(CASE WHEN {k} = 'VOID' THEN false "
        f"WHEN {k} = 'STRING' THEN try_variant_get({v}, '$', 'string') != '' "
        f"WHEN {k} = 'BOOLEAN' THEN try_variant_get({v}, '$', 'boolean') "
        f"WHEN {k} RLIKE '{NUMBER_KINDS}' THEN try_variant_get({v}, '$', 'double') != 0 "
        f"ELSE true END, false)"
    )


def first_present_sql(props: str, keys: list[str]) -> str:
    """``a ‖ b ‖ …``: the first value of a ``map<string, variant>`` that is present and
    not null, '', 0 or false. Absent keys drop out of the candidate array."""
    candidates = "array(" + ", ".join(f"try_element_at({props}, '{k}')" for k in keys) + ")"
    return f"get(filter({candidates}, v -> v IS NOT NULL AND {present_sql('v')}), 0)"


def text_sql(v: str) -> str:
    return f"try_variant_get({v}, '$', 'string')"


def number_sql(v: str) -> str:
    """A JSON number as double; text parsed as dot-decimal; booleans as 1/0; else NULL."""
    k = _kind_sql(v)
    t = f"trim(try_variant_get({v}, '$', 'string'))"
    return (
        f"CASE WHEN {k} = 'STRING' THEN (CASE WHEN {t} RLIKE {sql_string(DECIMAL_TEXT)} "
        f"THEN try_cast({t} AS DOUBLE) END) "
        f"WHEN {k} = 'BOOLEAN' THEN CAST(try_variant_get({v}, '$', 'boolean') AS DOUBLE) "
        f"ELSE try_variant_get({v}, '$', 'double') END"
    )


def truth_sql(v: str) -> str:
    """Truth of a flag value: booleans, non-zero numbers and recognised texts."""
    k = _kind_sql(v)
    low = f"lower(try_variant_get({v}, '$', 'string'))"
    trues = ", ".join(f"'{x}'" for x in TRUE_TEXTS)
    falses = ", ".join(f"'{x}'" for x in FALSE_TEXTS)
    return (
        f"coalesce(CASE WHEN {v} IS NULL OR {k} = 'VOID' THEN false "
        f"WHEN {k} = 'BOOLEAN' THEN try_variant_get({v}, '$', 'boolean') "
        f"WHEN {k} = 'STRING' THEN (CASE WHEN {low} IN ({trues}) THEN true "
        f"WHEN {low} IN ({falses}) THEN false ELSE true END) "
        f"ELSE try_variant_get({v}, '$', 'double') != 0 END, false)"
    )


def normalize_parkings(features: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One Bronze parking per feature, with a positional id per document; ``keep`` columns ride along."""
    parsed = features.selectExpr(
        *keep, "source_file", "position", "geometry.coordinates AS _xy",
        "try_variant_get(try_parse_json(properties), '$', 'map<string,variant>') AS _p",
    )
    picks = [("name", NAME_KEYS), ("address", ADDRESS_KEYS), ("capacity", CAPACITY_KEYS), ("pmr", PMR_KEYS),
             ("rate", RATE_KEYS), ("open", OPEN_24H_KEYS), ("operator", OPERATOR_KEYS), ("charging", CHARGING_KEYS)]
    # Each pick is its own column, so the typed conversions below refer to it
    # instead of repeating the lookup wherever they test its kind.
    picked = parsed.selectExpr(*keep, "source_file", "position", "_xy",
                               *[f"{first_present_sql('_p', keys)} AS _{name}" for name, keys in picks])
    return picked.selectExpr(
        *keep, "source_file",
        "format_string('parking_%02d', position + 1) AS id",
        f"coalesce({text_sql('_name')}, '') AS name",
        f"coalesce({text_sql('_address')}, '') AS address",
        "get(_xy, 1) AS lat",
        "get(_xy, 0) AS lon",
        f"coalesce(try_cast({number_sql('_capacity')} AS INT), 0) AS capacity",
        f"coalesce(try_cast({number_sql('_pmr')} AS INT), 0) AS pmr_spots",
        f"coalesce({number_sql('_rate')}, 0D) AS hourly_rate_eur",
        f"{truth_sql('_open')} AS open_24h",
        f"coalesce({text_sql('_operator')}, '') AS operator",
        f"{truth_sql('_charging')} AS electric_charging",
    )


def property_key_profile(features: DataFrame) -> DataFrame:
    """Per snapshot_date and property key: features having it, by JSON value kind."""
    entries = features.select(
        "snapshot_date",
        F.explode(F.try_variant_get(F.try_parse_json("properties"), "$", "map<string,variant>"))
        .alias("property", "value"),
    )
    kind = F.upper(F.schema_of_variant("value"))
    text = F.try_variant_get("value", "$", "string")
    is_string = kind == "STRING"
    return (
        entries.groupBy("snapshot_date", "property").agg(
            F.count("*").alias("features"),
            F.count_if(kind == "VOID").alias("null_values"),
            F.count_if(is_string & (text == "")).alias("empty_values"),
            F.count_if(kind.rlike(NUMBER_KINDS)).alias("numbers"),
            F.count_if(is_string & (text != "")).alias("strings"),
            F.count_if(kind == "BOOLEAN").alias("booleans"),
        )
    )
