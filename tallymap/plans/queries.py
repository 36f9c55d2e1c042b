"""The stages of the turnout pipeline, exposed as queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymap.operators.reshape import sum_by_key
from tallymap.plans.buckets import (
    merge_bucket_counts,
    turnout_from_counts,
    registered_buckets,
    registration_counts,
    vote_counts,
)
from tallymap.plans.changes import (
    monthly_churn,
    registration_versions,
    vote_counts_as_of,
)
from tallymap.plans.dataset import Dataset, query_store
from tallymap.plans.voters import attach_registrations, distinct_voters
from tallymap.schemas import BUCKET_KEY


def registered_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum precinct registration counts by election, county and demographic group (the turnout denominators)."""
    dataset = Dataset(spark, data_dir)
    return registered_buckets(dataset.county_stats, dataset.listed_elections)


def election_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate voting records to one row per voter and listed election."""
    dataset = Dataset(spark, data_dir)
    return distinct_voters(dataset.history, dataset.listed_elections)


def enriched_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each election's voters, enriched with registration county, demographic codes and age group."""
    dataset = Dataset(spark, data_dir)
    table = query_store(spark, "enriched_voters").table("enriched_voters")
    return table.replace(attach_registrations(dataset.voters(), dataset.roster))


def voted_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count voters by election, registration county and demographic group (the turnout numerators)."""
    dataset = Dataset(spark, data_dir)
    return sum_by_key(
        BUCKET_KEY,
        vote_counts(dataset.history, dataset.roster, dataset.listed_elections),
    )


def turnout_as_of_election(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnout by each voter's county and party as of election day, so later moves do not affect past votes."""
    dataset = Dataset(spark, data_dir)
    votes = vote_counts_as_of(
        dataset.history, dataset.roster, dataset.changes, dataset.listed_elections
    )
    return turnout_from_counts(
        merge_bucket_counts(
            registration_counts(dataset.county_stats, dataset.listed_elections), votes
        )
    )


def roster_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change log as numbered registration versions with validity periods (SCD Type 2)."""
    table = query_store(spark, "roster_versions").table("roster_versions")
    return table.replace(registration_versions(Dataset(spark, data_dir).changes))


def roster_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly registration gains and losses per county, which show how quickly a snapshot goes stale."""
    return monthly_churn(registration_versions(Dataset(spark, data_dir).changes))
