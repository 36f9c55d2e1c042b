"""Queries that build the map tables from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymap.functions.demographics import ALL
from tallymap.maps import layers, options, publish, scale, slices
from tallymap.plans.buckets import counted_stats
from tallymap.plans.dataset import Dataset, query_store
from tallymap.plans.elections import Calendar, Election
from tallymap.schemas import BUCKET_KEY, CODES
from tallymap.session import scratch_folder
from tallymap.sources.features import write_feature_collections


def _resolve_election(data: Dataset, election: str | None) -> Calendar:
    return (
        data.newest_election
        if election is None
        else data.listed_elections.only(Election.parse(election))
    )


def slice_county_turnout(
    spark: SparkSession,
    data_dir: str,
    election: str | None = None,
    party_cd: str = "DEM",
    race_code: str = ALL,
    ethnic_code: str = ALL,
    sex_code: str = ALL,
    age_group: str = "Age 26 - 40",
) -> DataFrame:
    """Return county and statewide turnout for one filter combination, by default in the latest election."""
    data = Dataset(spark, data_dir)
    calendar = _resolve_election(data, election)
    filters = dict(
        zip(CODES, (party_cd, race_code, ethnic_code, sex_code, age_group), strict=True)
    )
    return slices.compute_slice_turnout(
        data.turnout(calendar), max(calendar.dates, default=None), filters
    )


def slice_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write county turnout for every election and every combination of the five filters."""
    cube = slices.county_cube(Dataset(spark, data_dir).turnout())
    return query_store(spark, "slice_cube").table("slice_cube").replace(cube)


def slice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statewide turnout and its display text for every election and filter combination."""
    return slices.statewide_cube(Dataset(spark, data_dir).turnout())


def slice_scale_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5th and 95th percentiles of county turnout, which bound each map's colour scale."""
    return scale.scale_bounds(slices.county_cube(Dataset(spark, data_dir).turnout()))


def slice_scaled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale county turnout to 0..1 within each slice, so that maps show contrast despite outliers."""
    cube = slices.county_cube(Dataset(spark, data_dir).turnout())
    return scale.with_scaled_rates(cube).select(*BUCKET_KEY, "turnout", "scaled")


def map_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five legend entries for every election and filter combination."""
    return scale.build_legend(slice_scale_bounds(spark, data_dir))


def map_layer(
    spark: SparkSession, data_dir: str, election: str | None = None
) -> DataFrame:
    """Export turnout for one election, by default the latest, and write the choropleth layer built from it."""
    data = Dataset(spark, data_dir)
    store = query_store(spark, "map_layer")
    calendar = _resolve_election(data, election)
    turnout_csv = store.export("turnout_csv", data.turnout(calendar))
    return publish.publish_layer(
        store, turnout_csv, data.features, max(calendar.dates, default=None)
    )


def map_tooltips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tooltip for every county feature on each election's unfiltered map."""
    data = Dataset(spark, data_dir)
    return layers.build_tooltips(data.turnout(), data.features)


def load_county_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load county features from GeoJSON into a table with join keys and bounding boxes."""
    raw_features = Dataset(spark, data_dir).raw("county_features")
    geojson_path = write_feature_collections(
        raw_features, scratch_folder(spark, "geojson")
    )
    return publish.publish_features(
        query_store(spark, "load_county_features"), geojson_path
    ).drop("geometry")


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each election's options for the five demographic filters, with positions and display labels."""
    data = Dataset(spark, data_dir)
    return options.code_choices(counted_stats(data.county_stats, data.listed_elections))


def election_options(
    spark: SparkSession, data_dir: str, requested_date: str = "2023-10-03"
) -> DataFrame:
    """List the elections that have turnout data, latest first, and flag the selected one."""
    data = Dataset(spark, data_dir)
    return options.election_choices(
        counted_stats(data.stats, data.listed_elections),
        Election.parse(requested_date).date,
    )
