"""Jobs that publish the county features and choropleth layer from input files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.errors import InputError
from tallymap.functions.geojson import geometry_type, extract_ring_points
from tallymap.functions.text import parse_leading_integer, trim_to_null
from tallymap.maps.layers import build_choropleth_layer
from tallymap.maps.options import election_choices
from tallymap.schemas import BUCKET_KEY, CODES, COUNTS
from tallymap.sources.csv_files import read_csv
from tallymap.sources.features import read_feature_collections
from tallymap.sources.store import VersionedOutput, Store

log = logging.getLogger(__name__)


def read_turnout_export(spark: SparkSession, path: str) -> DataFrame:
    """Read turnout buckets from a CSV file, a directory of CSV files, or the current version of a published export.

    The file may have been edited by hand, so columns are resolved by name and counts parsed as leading integers.
    """
    current_version = VersionedOutput(spark, path).current()
    df = read_csv(spark, current_version.folder if current_version else path)
    if missing := [name for name in (*BUCKET_KEY, *COUNTS) if name not in df.columns]:
        raise InputError(f"The turnout export {path} lacks the columns {missing}.")
    return df.select(
        trim_to_null("election_date").alias("election_date"),
        F.upper("county_desc").alias("county_desc"),
        *CODES,
        *(parse_leading_integer(count).alias(count) for count in COUNTS),
    )


def resolve_election_date(buckets: DataFrame, requested_date: str | None = None) -> str:
    """Return `requested_date` if it has turnout buckets, otherwise the latest election date."""
    selected_date = (
        election_choices(buckets, requested_date)
        .filter("selected")
        .first()
        .election_date
    )
    if requested_date not in (None, selected_date):
        log.warning(
            "There is no turnout for %s; showing %s instead.",
            requested_date,
            selected_date,
        )
    return selected_date


def publish_layer(
    store: Store,
    turnout_csv: str,
    features: DataFrame,
    election_date: str | None = None,
) -> DataFrame:
    """Write the choropleth layer for every filter combination of one election, by default the latest."""
    buckets = read_turnout_export(store.spark, turnout_csv)
    election_buckets = buckets.filter(
        F.col("election_date") == (election_date or resolve_election_date(buckets))
    )
    return store.table("map_layer").replace(
        build_choropleth_layer(election_buckets, features)
    )


def publish_features(store: Store, geojson_path: str) -> DataFrame:
    """Write the map features with their join key, point count, bounding box and geometry as a JSON string."""
    features = read_feature_collections(store.spark, geojson_path).withColumn(
        "points", extract_ring_points("geometry")
    )
    longitudes = F.transform("points", lambda point: F.get(point, 0))
    latitudes = F.transform("points", lambda point: F.get(point, 1))
    enriched_features = features.select(
        "feature_id",
        "county_name",
        "county_key",
        geometry_type("geometry").alias("geometry_type"),
        F.size("points").cast("bigint").alias("point_count"),
        F.array_min(longitudes).alias("min_lon"),
        F.array_min(latitudes).alias("min_lat"),
        F.array_max(longitudes).alias("max_lon"),
        F.array_max(latitudes).alias("max_lat"),
        "geometry",
    )
    return store.table("county_features").replace(enriched_features)
