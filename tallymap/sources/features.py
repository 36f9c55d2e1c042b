"""Read county map features from GeoJSON feature collections or a table of feature JSON strings.

Both readers return `feature_id`, `county_name`, `county_key` (the upper-cased name, used as a lookup key) and
`geometry` (a JSON string).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.functions.geojson import FEATURE_SCHEMA, county_name, json_object_or_empty

FEATURES_PER_COLLECTION = 256

_COLLECTION_SCHEMA = f"feature_ids array<bigint>, features array<{FEATURE_SCHEMA}>"


def _feature_columns(feature: Column) -> list[Column]:
    name = county_name(feature["properties"])
    return [
        name.alias("county_name"),
        F.upper(name).alias("county_key"),
        feature["geometry"].alias("geometry"),
    ]


def parse_features(raw_features: DataFrame) -> DataFrame:
    """Parse features from `feature_id` and `feature_json`. Malformed JSON yields no name or geometry."""
    feature = F.from_json(json_object_or_empty(F.col("feature_json")), FEATURE_SCHEMA)
    return raw_features.withColumn("feature", feature).select(
        "feature_id", *_feature_columns(F.col("feature"))
    )


def read_feature_collections(spark: SparkSession, path: str) -> DataFrame:
    """Read features from a GeoJSON file or folder, failing on invalid JSON.

    A feature's id is its 1-based position in the file unless the collection provides `feature_ids`,
    which is required when a map is split across multiple files.
    """
    collections = spark.read.schema(_COLLECTION_SCHEMA).json(
        path, multiLine=True, mode="FAILFAST"
    )
    features = collections.select(
        "feature_ids", F.posexplode("features").alias("place", "feature")
    )
    feature_id = F.coalesce(F.get("feature_ids", F.col("place")), F.col("place") + 1)
    return features.select(
        feature_id.alias("feature_id"), *_feature_columns(F.col("feature"))
    )


def write_feature_collections(raw_features: DataFrame, path: str) -> str:
    """Write GeoJSON files of at most `FEATURES_PER_COLLECTION` features each and return `path`."""
    feature = F.struct(
        "feature_id", json_object_or_empty(F.col("feature_json")).alias("text")
    )
    collection_id = F.floor(F.col("feature_id") / FEATURES_PER_COLLECTION)
    collections = raw_features.groupBy(collection_id).agg(
        F.sort_array(F.collect_list(feature)).alias("members")
    )
    collection_json = F.format_string(
        '{"type": "FeatureCollection", "feature_ids": %s, "features": [%s]}',
        F.to_json("members.feature_id"),
        F.array_join("members.text", ", "),
    )
    collections.select(collection_json).write.option("maxRecordsPerFile", 1).text(path)
    return path
