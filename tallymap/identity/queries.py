"""Duplicate registration queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymap.identity import consolidation, duplicates, linkage
from tallymap.plans.dataset import Dataset, query_store


def similar_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate id pairs at the same address, allowing one typo in the first name."""
    return duplicates.find_similar_pairs(Dataset(spark, data_dir).roster)


def duplicate_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that belong to the same person, linked transitively by shared addresses and phone numbers."""
    return duplicates.cluster_duplicate_ids(Dataset(spark, data_dir).roster)


def consolidate_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the roster deduplicated to one registration per person, merging the vote history of all their ids."""
    dataset = Dataset(spark, data_dir)
    return consolidation.consolidate(
        query_store(spark, "consolidate_roster"), dataset.roster, dataset.history
    )


def probabilistic_person_linkage(
    spark: SparkSession, data_dir: str, min_probability: float = 0.9
) -> DataFrame:
    """Link ids of the same person using a model fitted to the roster, including across address and name changes."""
    store = query_store(spark, "probabilistic_person_linkage")
    return linkage.link_records(store, Dataset(spark, data_dir).roster, min_probability)


def approx_crowded_addresses(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find addresses that account for roughly `share` or more of all registrations."""
    return duplicates.find_frequent_addresses(Dataset(spark, data_dir).roster, share)
