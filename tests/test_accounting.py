"""Tests for invariants that must hold across query results."""

import random
from collections import Counter

from tallymap.audits import queries as audits
from tallymap.plans.dataset import Dataset
from tests.odd_rows import generate_edge_case_tables
from tests.support import to_multiset, write_tables


def sum_by_election(df, weight_fn=lambda row: 1):
    totals = Counter()
    for row in df.collect():
        totals[row.election_date] += weight_fn(row) or 0
    return +totals


def test_counted_lost_and_unmatched_voters_sum_to_total(spark, odd_dir):
    total_voters = sum_by_election(
        audits.qa_summary(spark, odd_dir), lambda row: row.total_voted_ncids
    )
    counted_voters = sum_by_election(
        Dataset(spark, odd_dir).turnout(), lambda row: row.voted_count
    )
    lost_voters = sum_by_election(
        audits.lost_vote_buckets(spark, odd_dir), lambda row: row.voted_count
    )
    unmatched_voters = sum_by_election(audits.unmatched_voters(spark, odd_dir))
    assert counted_voters and lost_voters and unmatched_voters
    assert counted_voters + lost_voters + unmatched_voters == total_voters


def test_results_are_invariant_to_history_duplicates_and_row_order(
    spark, odd_dir, tmp_path
):
    tables = generate_edge_case_tables()
    tables["vote_history"] *= 3
    random.Random(0).shuffle(tables["vote_history"])
    shuffled_dir = write_tables(tmp_path, **tables)
    assert to_multiset(Dataset(spark, shuffled_dir).turnout()) == to_multiset(
        Dataset(spark, odd_dir).turnout()
    )
    assert to_multiset(audits.audit_sample(spark, shuffled_dir, size=3)) == to_multiset(
        audits.audit_sample(spark, odd_dir, size=3)
    )


def test_reconciliation_ignores_unlisted_stats_file(spark, odd_dir):
    status_df = audits.roster_stats_reconciliation(
        spark, odd_dir, election="2010-01-05"
    ).select("status")
    assert set(to_multiset(status_df)) == {("roster_only",)}
