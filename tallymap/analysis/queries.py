"""Query entry points that run the turnout analyses on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymap.analysis import counties, geography, groups, precincts
from tallymap.plans.dataset import Dataset, query_store
from tallymap.session import materialize


def county_rankings(
    spark: SparkSession, data_dir: str, k: int = 10, min_registered: int = 10
) -> DataFrame:
    """Return the counties with the highest and lowest turnout for each election and party."""
    return counties.rank_counties(Dataset(spark, data_dir).turnout(), k, min_registered)


def county_turnout_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return county turnout per election, with the change since the previous one and a three-election rolling rate."""
    return counties.compute_turnout_trend(Dataset(spark, data_dir).turnout())


def standardized_county_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each county's votes with the number expected from its demographic composition."""
    return counties.compute_standardized_turnout(Dataset(spark, data_dir).turnout())


def turnout_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each county's turnout change into a rate effect and a party and age composition effect."""
    return counties.decompose_turnout_change(Dataset(spark, data_dir).turnout())


def group_turnout_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each demographic group's turnout with that of the rest of its county."""
    return groups.compute_turnout_gaps(Dataset(spark, data_dir).turnout())


def electorate_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's vote share with its registration share to measure over- or under-representation."""
    return groups.compute_group_shares(Dataset(spark, data_dir).turnout())


def suppressed_turnout_release(
    spark: SparkSession, data_dir: str, min_registered: int = 10
) -> DataFrame:
    """Export a public turnout table with small groups rolled up and totals preserved."""
    release = materialize(
        groups.suppress_small_buckets(
            Dataset(spark, data_dir).turnout(), min_registered
        )
    )
    query_store(spark, "suppressed_turnout_release").export("turnout_release", release)
    return release


def precinct_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnout at the precinct grain, which the county-level build does not retain."""
    dataset = Dataset(spark, data_dir)
    return precincts.compute_precinct_turnout(
        dataset.history, dataset.stats, dataset.listed_elections
    )


def precinct_outliers(
    spark: SparkSession, data_dir: str, min_registered: int = 20, threshold: float = 3.5
) -> DataFrame:
    """Flag precincts with turnout far from the election median, which may indicate missing or duplicate records."""
    return precincts.score_outliers(
        precinct_turnout(spark, data_dir), min_registered, threshold
    )


def neighbor_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each county's turnout with that of its adjacent counties."""
    dataset = Dataset(spark, data_dir)
    return geography.compute_neighbor_turnout(dataset.turnout(), dataset.features)


def low_turnout_regions(
    spark: SparkSession, data_dir: str, threshold_ratio: float = 0.95
) -> DataFrame:
    """Find contiguous regions of counties with turnout below `threshold_ratio` times the statewide rate."""
    dataset = Dataset(spark, data_dir)
    return geography.find_low_turnout_regions(
        dataset.turnout(), dataset.features, threshold_ratio
    )
