"""Spatial analysis of county turnout. Two counties are adjacent if their boundaries share a vertex."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.geojson import extract_ring_points
from tallymap.functions.rates import or_zero, safe_divide, safe_turnout_rate
from tallymap.functions.text import composite_key
from tallymap.operators.components import connected_components, link_to_anchors
from tallymap.plans.buckets import county_totals
from tallymap.schemas import COUNTY_KEY
from tallymap.session import materialize


def _find_touching_county_sets(features: DataFrame) -> DataFrame:
    """Return the distinct sets of `counties` that share a boundary vertex.

    A shared border deduplicates to one row regardless of its vertex count, and only a few counties can share a vertex.
    """
    named_features = features.filter(F.col("county_key") != "")
    points = named_features.select(
        "county_key", F.explode(extract_ring_points("geometry")).alias("point")
    )
    vertices = points.select(
        "county_key", F.get("point", 0).alias("lon"), F.get("point", 1).alias("lat")
    ).dropna()
    counties_by_vertex = vertices.groupBy("lon", "lat").agg(
        F.sort_array(F.collect_set("county_key")).alias("counties")
    )
    return (
        counties_by_vertex.filter(F.size("counties") > 1).select("counties").distinct()
    )


def find_adjacent_counties(features: DataFrame) -> DataFrame:
    """Return the distinct (`county_desc`, `neighbor`) pairs of adjacent counties."""
    members = _find_touching_county_sets(features).withColumn(
        "county_desc", F.explode("counties")
    )
    neighbor = F.explode(F.array_remove("counties", F.col("county_desc")))
    return members.select("county_desc", neighbor.alias("neighbor")).distinct()


def compute_neighbor_turnout(buckets: DataFrame, features: DataFrame) -> DataFrame:
    """Compute each county's turnout and the pooled turnout of its adjacent counties in the same election."""
    totals = materialize(county_totals(buckets))
    neighbor_totals = totals.withColumnRenamed("county_desc", "neighbor").join(
        find_adjacent_counties(features), "neighbor"
    )
    neighbor_stats = neighbor_totals.groupBy(*COUNTY_KEY).agg(
        F.count("*").alias("neighbor_count"),
        safe_divide(F.sum("voted_count"), F.sum("registered_count")).alias(
            "neighbor_turnout"
        ),
    )
    return totals.join(neighbor_stats, list(COUNTY_KEY), "left").select(
        *COUNTY_KEY,
        safe_turnout_rate().alias("turnout"),
        or_zero("neighbor_count").alias("neighbor_count"),
        "neighbor_turnout",
    )


def find_low_turnout_regions(
    buckets: DataFrame, features: DataFrame, threshold_ratio: float
) -> DataFrame:
    """Find connected components of counties with turnout below `threshold_ratio` times the statewide rate."""
    statewide_window = Window.partitionBy("election_date")
    state_rate = safe_divide(
        F.sum("voted_count").over(statewide_window),
        F.sum("registered_count").over(statewide_window),
    )
    county_nodes = county_totals(buckets).withColumns(
        {"state_rate": state_rate, "node": composite_key(*COUNTY_KEY)}
    )
    low_turnout = materialize(
        county_nodes.filter(safe_turnout_rate() < threshold_ratio * F.col("state_rate"))
    )

    members = _find_touching_county_sets(features).withColumn(
        "county_desc", F.explode("counties")
    )
    adjacency_key = composite_key("election_date", F.to_json("counties")).alias(
        "meeting"
    )
    node_keys = low_turnout.join(members, "county_desc").select("node", adjacency_key)
    components = connected_components(
        link_to_anchors(node_keys, "node", "meeting").select("node", "anchor")
    )

    with_component = low_turnout.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    region_window = Window.partitionBy("component")
    return with_component.select(
        *COUNTY_KEY,
        F.min("county_desc").over(region_window).alias("region_id"),
        F.count("*").over(region_window).alias("region_size"),
        (
            F.sum("voted_count").over(region_window)
            / F.sum("registered_count").over(region_window)
        ).alias("region_turnout"),
    )
