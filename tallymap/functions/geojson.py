"""Helpers for parsing county names and coordinates from GeoJSON strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Keep both fields as raw JSON so that a type mismatch in one does not affect parsing of the other.
FEATURE_SCHEMA = "struct<properties: string, geometry: string>"

_RINGS_SCHEMA = "array<array<array<double>>>"


def json_object_or_empty(text: Column) -> Column:
    """Return the text if it is exactly one JSON object, otherwise `{}`.

    Spark's parser ignores trailing content after the first value, so the text is wrapped in an envelope
    with a final sentinel field that is only parsed if everything before it is well-formed.
    """
    envelope = F.concat(F.lit('{"content":'), text, F.lit(',"complete":true}'))
    parsed = F.from_json(
        envelope, "content string, complete boolean", STRICT_JSON_OPTIONS
    )
    return F.when(text.rlike(r"\A\s*\{") & parsed["complete"], text).otherwise("{}")


def county_name(properties: Column) -> Column:
    """Return the raw `County` property, or an empty string if it is missing."""
    return F.coalesce(F.from_json(properties, "County string")["County"], F.lit(""))


def geometry_type(geometry: Column | str) -> Column:
    """Return the geometry's declared type, or null if the geometry is missing."""
    return F.from_json(geometry, "type string")["type"]


def extract_ring_points(geometry: Column | str) -> Column:
    """Flatten Polygon or MultiPolygon rings into `[longitude, latitude]` points; empty for any other input."""
    geom_type = geometry_type(geometry)
    polygon = F.from_json(geometry, f"coordinates {_RINGS_SCHEMA}")["coordinates"]
    polygons = F.from_json(geometry, f"coordinates array<{_RINGS_SCHEMA}>")[
        "coordinates"
    ]
    rings = F.when(geom_type == "Polygon", polygon).when(
        geom_type == "MultiPolygon", F.flatten(polygons)
    )
    return F.coalesce(F.flatten(rings), F.array())
