"""Query entry points that run the audits on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.audits import coverage, deliveries, history, matching, roster
from tallymap.operators.sampling import stratified_sample
from tallymap.plans.buckets import merge_bucket_counts, registration_counts, vote_counts
from tallymap.plans.dataset import Dataset, query_store
from tallymap.plans.elections import Election, discover_calendar
from tallymap.plans.voters import attach_registrations, distinct_voters
from tallymap.schemas import ROSTER_FIELDS
from tallymap.session import materialize
from tallymap.sources.delimited import strip_carriage_return


def _ledger(dataset: Dataset) -> DataFrame:
    registrations = registration_counts(dataset.county_stats, dataset.listed_elections)
    return merge_bucket_counts(
        registrations,
        vote_counts(dataset.history, dataset.roster, dataset.listed_elections),
    )


def qa_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export per-election counts of unmatched voters and county conflicts."""
    dataset = Dataset(spark, data_dir)
    matches = matching.match_pairs(dataset.voters(), dataset.profiles())
    summary = materialize(matching.summarize_matches(matches, dataset.listed_elections))
    query_store(spark, "qa_summary").report("qa_summary", summary)
    return summary


def unmatched_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one list per election of voters excluded from turnout because they have no roster county."""
    dataset = Dataset(spark, data_dir)
    voters = materialize(
        matching.filter_unmatched_voters(
            attach_registrations(dataset.voters(), dataset.roster)
        )
    )
    query_store(spark, "unmatched_voters").export_lists(
        "unmatched_voters", voters, dataset.listed_elections.dates
    )
    return voters


def county_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one list per election of voters whose reporting and registration counties differ."""
    dataset = Dataset(spark, data_dir)
    voters = materialize(
        matching.filter_county_conflicts(
            attach_registrations(dataset.voters(), dataset.roster)
        )
    )
    query_store(spark, "county_conflicts").export_lists(
        "county_conflicts", voters, dataset.listed_elections.dates
    )
    return voters


def county_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voter flows from voting county to current registration county, which shift turnout between counties."""
    dataset = Dataset(spark, data_dir)
    return matching.compute_county_flows(dataset.voters(), dataset.roster)


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match coverage between vote and registration counts, and overall turnout, for each election."""
    dataset = Dataset(spark, data_dir)
    return coverage.coverage(_ledger(dataset), dataset.listed_elections)


def lost_vote_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buckets whose votes are excluded from turnout because the denominator is missing, with the reason."""
    return coverage.lost_votes(_ledger(Dataset(spark, data_dir)))


def roster_stats_reconciliation(
    spark: SparkSession, data_dir: str, election: str = "2025-11-04"
) -> DataFrame:
    """Reconcile the roster with an election's published registration counts, by county and group."""
    dataset = Dataset(spark, data_dir)
    return coverage.reconcile_roster(
        dataset.roster,
        dataset.county_stats,
        dataset.listed_elections,
        Election.parse(election),
    )


def top_election_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 raw election labels that sort last, for inspecting label formats in the history."""
    return history.get_last_sorted_labels(
        history.count_rows_by_label(Dataset(spark, data_dir).raw("vote_history"))
    )


def election_label_audit(
    spark: SparkSession, data_dir: str, pattern: str = "2025"
) -> DataFrame:
    """Audit election labels for history that the build skips due to a malformed label or missing statistics file."""
    dataset = Dataset(spark, data_dir)
    return history.audit_labels(dataset.history, dataset.listed_elections, pattern)


def election_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every election date with the titles that counties reported for it."""
    titles = materialize(
        history.summarize_election_titles(Dataset(spark, data_dir).history)
    )
    sorted_titles = titles.orderBy("election_date", F.asc_nulls_last("election_desc"))
    query_store(spark, "election_catalog").export("elections", sorted_titles)
    return titles


def multi_county_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find voters reported by multiple counties in the same election, which deduplication would otherwise hide."""
    return history.find_multi_county_votes(Dataset(spark, data_dir).history)


def reporting_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each county's votes reported within 1, 3, 7, 21 and 90 days of each election."""
    return history.count_votes_by_deadline(
        Dataset(spark, data_dir).history, (1, 3, 7, 21, 90)
    )


def doubtful_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find votes by voters the roster shows as underage or not yet registered, suggesting an incorrect ID or date."""
    dataset = Dataset(spark, data_dir)
    return history.find_votes_before_eligibility(dataset.history, dataset.roster)


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of voters, stratified by election and county, for manual review."""
    dataset = Dataset(spark, data_dir)
    voters = distinct_voters(dataset.history, dataset.listed_elections)
    return stratified_sample(
        voters,
        ["election_date", "voted_county_desc"],
        ["election_date", "ncid"],
        size,
        seed,
    )


def extract_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines a reader would skip, pad or truncate in each source file."""
    raw_lines = Dataset(spark, data_dir).raw("extract_lines")
    line = strip_carriage_return(F.col("line_bytes").cast("string"))
    return deliveries.audit_file_lines(raw_lines.withColumn("line", line))


def discover_elections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the elections parsed from statistics file names, with their input row counts."""
    dataset = Dataset(spark, data_dir)
    calendar = discover_calendar(dataset.stats_listing, "the statistics listing")
    return deliveries.describe_stats_files(
        dataset.raw("stats_files"), dataset.stats, dataset.history, calendar
    )


def stats_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize statistics rows and their registration totals by outcome: counted, or the reason for exclusion."""
    dataset = Dataset(spark, data_dir)
    return deliveries.audit_stats_rows(dataset.stats, dataset.listed_elections)


def duplicate_roster_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate roster IDs and the number of overcounted votes each one causes."""
    dataset = Dataset(spark, data_dir)
    return roster.find_duplicate_ids(
        dataset.roster, dataset.history, dataset.listed_elections
    )


def roster_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all roster fields to detect shifted or empty columns before a build."""
    return roster.profile_fields(Dataset(spark, data_dir).roster, ROSTER_FIELDS)
