"""Queries that run the estimates and models on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymap.estimates import (
    group_models,
    projection,
    propensity,
    raking,
    segments,
    summaries,
)
from tallymap.plans.buckets import counted_stats
from tallymap.plans.dataset import Dataset, query_store
from tallymap.session import literal_table, materialize


def approx_distinct_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a HyperLogLog sketch per election and county, and estimate distinct voters from the sketches."""
    table = query_store(spark, "approx_distinct_voters").table("voter_sketches")
    return summaries.estimate_distinct_voters(
        table.replace(summaries.voter_sketches(Dataset(spark, data_dir).history))
    )


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10th, 25th, 50th, 75th and 90th percentiles of voter age by election and party."""
    dataset = Dataset(spark, data_dir)
    return summaries.age_quantiles(
        dataset.history, dataset.roster, (10, 25, 50, 75, 90)
    )


def sampled_turnout_preview(
    spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate statewide turnout by party from a sample of registrants, as a preview of the full build."""
    dataset = Dataset(spark, data_dir)
    return summaries.estimate_party_turnout(
        dataset.history,
        dataset.roster,
        dataset.county_stats,
        dataset.listed_elections,
        share,
        seed,
    )


def rake_roster_weights(
    spark: SparkSession, data_dir: str, sweeps: int = 10
) -> DataFrame:
    """Compute weights that rake the current roster to each election's registration totals by county, party and age."""
    dataset = Dataset(spark, data_dir)
    return raking.compute_raking_weights(
        dataset.roster, dataset.county_stats, dataset.listed_elections, sweeps
    )


def turnout_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the odds ratio of voting for each party and demographic group, controlling for the other codes."""
    return group_models.estimate_odds_ratios(Dataset(spark, data_dir).turnout())


def small_group_turnout_model(
    spark: SparkSession, data_dir: str, confidence: float = 0.9
) -> DataFrame:
    """Estimate smoothed turnout with intervals for small groups, pooling across counties, groups and elections."""
    return group_models.estimate_smoothed_turnout(
        Dataset(spark, data_dir).turnout(), confidence
    )


def bucket_turnout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each county's turnout by group from other counties and report the error against a constant baseline."""
    predictions = materialize(
        projection.project_turnout(Dataset(spark, data_dir).turnout())
    )
    query_store(spark, "bucket_turnout_model").report(
        "projection_errors", projection.projection_errors(predictions)
    )
    return predictions


def vote_propensity_model(
    spark: SparkSession,
    data_dir: str,
    examples_per_person: int = propensity.EXAMPLES_PER_PERSON,
) -> DataFrame:
    """Train and store a vote propensity model, score every registrant and report the ROC AUC."""
    dataset = Dataset(spark, data_dir)
    store = query_store(spark, "vote_propensity_model")
    registrants = materialize(
        propensity.build_registrant_records(
            dataset.history, dataset.roster, dataset.held_elections
        )
    )
    propensity.train_model(
        store, registrants, dataset.held_elections, examples_per_person
    )
    scores = materialize(
        propensity.score_registrants(store, registrants, dataset.held_elections)
    )
    metrics = literal_table(
        spark, [[propensity.area_under_curve(scores)]], "area_under_curve double"
    )
    store.report("propensity_quality", metrics)
    return scores


def precinct_segments(
    spark: SparkSession, data_dir: str, count: int = 5, min_registered: int = 10
) -> DataFrame:
    """Cluster the latest election's precincts into segments with similar party and age composition."""
    dataset = Dataset(spark, data_dir)
    profiles = segments.build_precinct_profiles(
        counted_stats(dataset.stats, dataset.newest_election), min_registered
    )
    return segments.segment_precincts(
        query_store(spark, "precinct_segments"), profiles, count
    )
