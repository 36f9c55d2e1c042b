"""Deduplicate the roster to one registration per person, so repeated rows and duplicate ids do not inflate counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.dates import try_label_to_iso
from tallymap.functions.rates import or_zero
from tallymap.identity.duplicates import cluster_duplicate_ids
from tallymap.operators.joins import sort_merge_join
from tallymap.plans.changes import first_profile
from tallymap.plans.voters import filter_valid_ids, collect_vote_dates
from tallymap.schemas import REGISTRATION_FIELDS
from tallymap.session import materialize, run_concurrently
from tallymap.sources.store import Store


def _ids(roster: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per roster id with its `person_id`, `is_shared` flag, `best` row, `row_count` and `voted_on`."""
    registration_day = F.unix_date(try_label_to_iso("registr_dt").cast("date"))
    precedence = (
        F.col("status_cd").eqNullSafe("R").alias("is_removed"),
        registration_day.isNull().alias("is_undated"),
        (-registration_day).alias("staleness"),
        F.col("ncid"),
    )
    ids_df = (
        filter_valid_ids(roster)
        .groupBy("ncid")
        .agg(first_profile(*precedence).alias("best"), F.count("*").alias("rows"))
    )
    clustered_df = sort_merge_join(
        ids_df, cluster_duplicate_ids(roster), "ncid", "left"
    )
    return sort_merge_join(
        clustered_df, collect_vote_dates(history), "ncid", "left"
    ).select(
        "ncid",
        F.coalesce("cluster_id", "ncid").alias("person_id"),
        F.isnotnull("cluster_id").alias("is_shared"),
        "best",
        F.col("rows").alias("row_count"),
        "voted_on",
    )


def _people(ids_df: DataFrame) -> DataFrame:
    """Aggregate to one row per person. Most ids have no duplicates, so only clustered ids are shuffled again."""
    singletons_df = ids_df.filter(~F.col("is_shared")).select(
        "person_id",
        "best",
        F.lit(1).alias("id_count"),
        "row_count",
        F.array_size("voted_on").alias("days"),
    )
    clustered_df = ids_df.filter("is_shared")
    merged_df = clustered_df.groupBy("person_id").agg(
        F.min("best").alias("best"),
        F.count("*").alias("id_count"),
        F.sum("row_count").alias("row_count"),
    )
    votes_df = clustered_df.select("person_id", F.explode("voted_on").alias("day"))
    vote_counts_df = votes_df.groupBy("person_id").agg(
        F.count_distinct("day").alias("days")
    )
    return singletons_df.unionByName(
        merged_df.join(vote_counts_df, "person_id", "left")
    ).select(
        "person_id",
        *(f"best.{field}" for field in REGISTRATION_FIELDS),
        "id_count",
        "row_count",
        or_zero("days").alias("elections_voted"),
    )


def consolidate(store: Store, roster: DataFrame, history: DataFrame) -> DataFrame:
    """Write one row per person to `consolidated_roster`, and the id-to-person mapping to `person_ids`.

    A person is a cluster of duplicate ids or a single unclustered id. Deduplication prefers non-removed rows,
    then the latest registration date. Each vote date counts once across all of a person's ids.
    """
    ids_df = materialize(_ids(roster, history))
    consolidated_df, _ = run_concurrently(
        store.spark,
        lambda: store.table("consolidated_roster").replace(_people(ids_df)),
        lambda: store.table("person_ids").replace(ids_df.select("ncid", "person_id")),
    )
    return consolidated_df
