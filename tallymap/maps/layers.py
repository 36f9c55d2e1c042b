"""Map layers that join turnout to features. Features without data are retained so the map has no gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.functions.display import (
    NO_DATA_TEXT,
    format_count,
    fill_color,
    format_percent,
)
from tallymap.functions.rates import clamp, sum_counts, turnout_rate
from tallymap.functions.text import trim_to_null
from tallymap.maps.scale import with_scaled_rates
from tallymap.maps.slices import county_cube
from tallymap.schemas import COUNTS, SLICE_KEY


def _join_to_features(
    counties: DataFrame, features: DataFrame, map_key: Sequence[str]
) -> DataFrame:
    """Return one row per map and feature with the matching county's metrics, or nulls if there is no match.

    A map has one row per county regardless of population, so missing counties are filled in within its partition.
    """
    feature_keys = features.select("feature_id", "county_name", "county_key")
    metrics = F.struct(
        *(name for name in counties.columns if name not in (*map_key, "county_desc"))
    )
    county_metrics = F.collect_list(F.struct("county_desc", metrics.alias("figures")))
    maps = counties.groupBy(*map_key).agg(county_metrics.alias("rated"))
    missing_counties = F.array_except(
        feature_keys.agg(F.collect_set("county_key")).scalar(), "rated.county_desc"
    )
    densified = maps.select(
        *map_key,
        F.concat("rated.county_desc", missing_counties).alias("county_key"),
        "rated.figures"
    )
    exploded = densified.select(
        *map_key, F.inline(F.arrays_zip("county_key", "figures"))
    )
    return exploded.join(feature_keys, "county_key").select(
        *map_key, "feature_id", "county_name", "figures.*"
    )


def build_choropleth_layer(buckets: DataFrame, features: DataFrame) -> DataFrame:
    """Compute the counts, rates and fill colour of every feature in every slice.

    The scale is fitted before the join, so counties without a matching feature still affect it.
    """
    layer = _join_to_features(
        with_scaled_rates(county_cube(buckets)), features, SLICE_KEY
    )
    color = fill_color(F.col("scaled")).alias("fill_color")
    return layer.select(
        *SLICE_KEY, "feature_id", "county_name", *COUNTS, "turnout", "scaled", color
    )


def tooltip_text() -> Column:
    """Format a feature's tooltip from its `county_name` and counts, e.g. on the output of `build_choropleth_layer`."""
    metrics_text = F.format_string(
        "Turnout: %s<br/>Voted: %s<br/>Registered: %s",
        format_percent(clamp(turnout_rate())),
        format_count("voted_count"),
        format_count("registered_count"),
    )
    body = F.when(F.col("registered_count").isNotNull(), metrics_text).otherwise(
        NO_DATA_TEXT
    )
    return F.format_string("<strong>%s County</strong><br/>%s", "county_name", body)


def build_tooltips(buckets: DataFrame, features: DataFrame) -> DataFrame:
    """Build the tooltip for every feature on each election's unfiltered map."""
    # Group buckets with no county under null, so an election that has only such buckets still gets a map.
    county = trim_to_null("county_desc").alias("county_desc")
    counties = buckets.groupBy("election_date", county).agg(*sum_counts())
    feature_counts = _join_to_features(counties, features, ["election_date"])
    return feature_counts.select(
        "election_date", "feature_id", "county_name", tooltip_text().alias("tooltip")
    )
