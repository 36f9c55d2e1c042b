"""Tests for sketches, samples and models, validated against exact results and held-out data."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymap.audits.queries import audit_sample
from tallymap.estimates import group_models, projection, propensity, queries, segments
from tallymap.plans.buckets import counted_stats
from tallymap.plans.dataset import Dataset
from tallymap.schemas import BUCKET_KEY, CODES, TURNOUT_SCHEMA
from tallymap.session import literal_table
from tests.odd_rows import generate_edge_case_tables
from tests.support import to_multiset, read_tables, fetch_sql_rows, write_tables


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def simulated(spark):
    """Return small buckets simulated from known turnout rates, and the true rates by bucket key."""
    rng = random.Random(4)
    elections = {"2020-01-01": 0.5, "2022-01-01": -0.2, "2024-01-01": 0.2}
    counties = {f"C{i}": rng.gauss(0, 0.3) for i in range(30)}
    parties = {"DEM": 0.2, "REP": 0.3, "UNA": -0.4, "": 0.0, None: -1.0}
    ages = {"young": -0.8, "middle": 0.0, "senior": 0.4, "old": 0.7}
    rows, rates_by_key = [], {}
    for election, county, party, age in product(elections, counties, parties, ages):
        log_odds = (
            elections[election]
            + counties[county]
            + parties[party]
            + ages[age]
            + rng.gauss(0, 0.3)
        )
        key, size = (election, county, party, "W", "NL", "F", age), rng.choice(
            [1, 2, 3, 5, 10, 30]
        )
        rates_by_key[key] = 1 / (1 + math.exp(-log_odds))
        votes = sum(rng.random() < rates_by_key[key] for _ in range(size))
        rows.append((*key, size, votes, votes / size))
    return literal_table(spark, rows, TURNOUT_SCHEMA), rates_by_key


def test_approx_distinct_voters_is_within_tolerance_for_all_grouping_sets(
    spark, data_dir
):
    exact_rows = fetch_sql_rows(
        data_dir,
        """SELECT year(election_day) AS held, county_desc, count(DISTINCT ncid) FROM dated_records
        WHERE trim(county_desc) <> '' GROUP BY CUBE (held, county_desc)""",
    )
    estimates = {
        tuple(row[:2]): row[2]
        for row in queries.approx_distinct_voters(spark, data_dir).collect()
    }
    assert estimates == {
        row[:2]: pytest.approx(row[2], rel=0.03, abs=1) for row in exact_rows
    }


def test_preview_is_within_sampling_error_and_exact_for_full_sample(spark, data_dir):
    query = """SELECT election_date, party_cd, sum(registered_count), sum(voted_count)
        FROM turnout_buckets GROUP BY ALL"""
    exact = {row[:3]: int(row[3]) for row in fetch_sql_rows(data_dir, query)}

    def run_preview(fraction):
        rows = queries.sampled_turnout_preview(spark, data_dir, fraction).collect()
        return {row[:3]: row.estimated_votes for row in rows}

    assert run_preview(1.0) == exact
    assert run_preview(0.1) == {
        key: pytest.approx(votes, abs=16 * math.sqrt(votes) + 40)
        for key, votes in exact.items()
    }


def test_audit_sample_draws_existing_voters_from_every_stratum(spark, data_dir):
    voters = fetch_sql_rows(data_dir, "SELECT * FROM election_voters")
    stratum_sizes = Counter((election, county) for election, _, county in voters)
    sample = audit_sample(spark, data_dir, size=5).collect()
    assert len({row[:3] for row in sample} & set(voters)) == len(sample)
    sample_sizes = Counter(
        (row.election_date, row.voted_county_desc, row.stratum_size) for row in sample
    )
    assert sample_sizes == {
        (*stratum, size): min(size, 5) for stratum, size in stratum_sizes.items()
    }
    assert sum(row.weight for row in sample) == pytest.approx(len(voters))


def test_odds_ratios_minimize_regularized_log_loss(spark, data_dir):
    fitted = {
        tuple(row[:3]): row
        for row in queries.turnout_odds_ratios(spark, data_dir).collect()
    }
    gradient = {
        term: 0.0 if term[1] == "intercept" else math.log(row.odds_ratio)
        for term, row in fitted.items()
    }
    trials = Counter()
    for election, _, *codes, registered, voted, _ in fetch_sql_rows(
        data_dir, "SELECT * FROM turnout_buckets"
    ):
        if registered > 0 and (election, "intercept", None) in fitted:
            factor_terms = [
                (election, code, value)
                for code, value in zip(CODES, codes)
                if value is not None
            ]
            terms = [(election, "intercept", None), *factor_terms]
            odds = math.prod(fitted[term].odds_ratio for term in terms)
            for term in terms:
                gradient[term] += registered * odds / (1 + odds) - min(
                    voted, registered
                )
                trials[term] += registered
    assert trials == {term: row.registered_count for term, row in fitted.items()}
    assert max(map(abs, gradient.values())) < 1e-6


def test_smoothed_estimates_outperform_raw_rates_with_calibrated_intervals(simulated):
    buckets_df, rates_by_key = simulated
    rows = group_models.estimate_smoothed_turnout(buckets_df, confidence=0.9).collect()
    true_rates = np.array([rates_by_key[row[: len(BUCKET_KEY)]] for row in rows])
    observed, estimated, low, high = (
        np.array([row[name] for row in rows])
        for name in ("observed_rate", "estimated_rate", "rate_low", "rate_high")
    )
    assert len(rows) == len(rates_by_key)
    assert np.all((0 <= low) & (low < estimated) & (estimated < high) & (high <= 1))
    assert (
        np.mean((estimated - true_rates) ** 2)
        < np.mean((observed - true_rates) ** 2) / 8
    )
    assert 0.85 < np.mean((low <= true_rates) & (true_rates <= high)) < 0.95


def test_projection_outperforms_constant_baseline_without_target_leakage(simulated):
    buckets_df, _ = simulated
    projected_df = projection.project_turnout(buckets_df)
    errors = projection.projection_errors(projected_df).first()
    assert errors.model_error < 0.7 * errors.constant_error

    is_target = (F.col("county_desc") == "C7") & (
        F.col("election_date") == "2024-01-01"
    )
    zeroed_df = buckets_df.withColumn(
        "voted_count", F.when(is_target, 0).otherwise(F.col("voted_count"))
    )
    before, after = (
        {
            row[: len(BUCKET_KEY)]: row.predicted_rate
            for row in df.filter(is_target).collect()
        }
        for df in (projected_df, projection.project_turnout(zeroed_df))
    )
    assert len(before) == 20
    assert after == pytest.approx(before)


def test_two_county_projection_trains_on_other_county(simulated):
    two_counties_df = simulated[0].filter("county_desc IN ('C1', 'C2')")
    is_other_county_latest = "county_desc = 'C2' AND election_date = '2024-01-01'"
    zeroed_df = two_counties_df.withColumn(
        "voted_count", F.expr(f"if({is_other_county_latest}, 0, voted_count)")
    )
    baseline_rate, lowered_rate = (
        projection.project_turnout(df)
        .filter("county_desc = 'C1'")
        .agg(F.avg("predicted_rate"))
        .first()[0]
        for df in (two_counties_df, zeroed_df)
    )
    assert lowered_rate < 0.1 < baseline_rate


def test_single_county_projection_falls_back_to_history(simulated, caplog):
    single_county_df = simulated[0].filter("county_desc = 'C7'")
    rates = [
        row.predicted_rate
        for row in projection.project_turnout(single_county_df).collect()
    ]
    assert len(rates) == 20
    assert all(0 <= rate <= 1 for rate in rates)
    assert "nothing is learned" in caplog.text


def test_propensity_outperforms_baseline_on_holdout_without_target_leakage(
    spark, medium_dir, tmp_path
):
    scores_df = queries.vote_propensity_model(spark, medium_dir)
    query = """SELECT ncid, count(*) FILTER (election_date < '2025-11-04'),
            count(*) FILTER (election_date = '2025-11-04') > 0
        FROM (SELECT DISTINCT ncid FROM registrations) LEFT JOIN distinct_votes USING (ncid) GROUP BY ncid"""
    assert to_multiset(scores_df.drop("propensity")) == Counter(
        fetch_sql_rows(medium_dir, query)
    )
    assert propensity.area_under_curve(scores_df) > propensity.area_under_curve(
        scores_df, "earlier_votes"
    )

    tables = read_tables(medium_dir)
    history = enumerate(tables["vote_history"])
    tables["vote_history"] = [
        row
        for i, row in history
        if i % 2 or "11/04/2025" not in str(row["election_lbl"])
    ]
    rescored_df = queries.vote_propensity_model(spark, write_tables(tmp_path, **tables))
    assert to_multiset(rescored_df.select("ncid", "voted")) != to_multiset(
        scores_df.select("ncid", "voted")
    )
    assert to_multiset(rescored_df.select("ncid", "propensity")) == to_multiset(
        scores_df.select("ncid", "propensity")
    )


def test_propensity_recovers_true_probabilities_with_edge_case_rows(spark, tmp_path):
    rng = random.Random(8)
    tables = generate_edge_case_tables()
    vote_probs = {f"H{i}": rng.choice([0.1, 0.5, 0.9]) for i in range(1500)}
    labels = [f"11/04/{year}" for year in range(2026, 2036)]
    tables["voter_roster"] += [
        {"ncid": ncid, "registr_dt": "01/01/2026", "status_cd": "A"}
        for ncid in vote_probs
    ]
    tables["vote_history"] += [
        {"ncid": ncid, "election_lbl": label}
        for ncid, label in product(vote_probs, labels)
        if rng.random() < vote_probs[ncid]
    ]
    scores = queries.vote_propensity_model(
        spark, write_tables(tmp_path, **tables)
    ).collect()

    assert all(0 <= row.propensity <= 1 for row in scores)
    for vote_prob in (0.1, 0.5, 0.9):
        mean_propensity = np.mean(
            [row.propensity for row in scores if vote_probs.get(row.ncid) == vote_prob]
        )
        assert mean_propensity == pytest.approx(vote_prob, abs=0.1)


@pytest.mark.parametrize("earlier_years", [1, 6])
def test_propensity_handles_short_history_and_spurious_dates(
    spark, tmp_path, earlier_years
):
    rng = random.Random(9)
    vote_probs = {f"H{i}": rng.betavariate(1, 1) for i in range(1500)}
    labels = [f"11/04/{year}" for year in range(2025 - earlier_years, 2026)]
    votes = [
        (ncid, label)
        for ncid, label in product(vote_probs, labels)
        if rng.random() < vote_probs[ncid]
    ]
    votes += [
        (min(vote_probs, key=vote_probs.get), f"01/0{day}/2025") for day in range(1, 5)
    ]
    data_dir = write_tables(
        tmp_path,
        voter_roster=[{"ncid": ncid} for ncid in vote_probs],
        vote_history=[{"ncid": ncid, "election_lbl": label} for ncid, label in votes],
    )
    scores_df = queries.vote_propensity_model(spark, data_dir)
    assert (
        propensity.area_under_curve(scores_df)
        > propensity.area_under_curve(scores_df, "earlier_votes") - 0.01
    )


def test_precinct_profiles_match_sql_aggregation(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    profiles_df = segments.build_precinct_profiles(
        counted_stats(data.stats, data.newest_election), min_registered=10
    )
    share_exprs = ", ".join(
        f"sum(if({code} = '{value}', head_count, 0)) / sum(head_count)"
        for code, value in segments.PROFILE_SHARES.values()
    )
    query = f"""SELECT county_desc, precinct_abbrv, sum(head_count) AS total, {share_exprs} FROM counted_stats
        WHERE election_date = '2025-11-04' AND head_count > 0 AND county_desc || precinct_abbrv IS NOT NULL
        GROUP BY ALL HAVING total >= 10"""
    assert to_multiset(profiles_df) == Counter(fetch_sql_rows(odd_dir, query))


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_assigns_one_segment_per_distinct_precinct_profile(spark, store, kinds):
    shares = (
        f"double(id % {kinds} = {i}) AS {share}"
        for i, share in enumerate(segments.PROFILE_SHARES)
    )
    base_cols = (
        f"string(id % {kinds}) AS county_desc",
        "string(id) AS precinct_abbrv",
        "10 AS registered_count",
    )
    rows = segments.segment_precincts(
        store, spark.range(30).selectExpr(*base_cols, *shares), segments=5
    ).collect()
    assert (
        len({row.segment for row in rows})
        == len({(row.county_desc, row.segment) for row in rows})
        == kinds
    )
    assert [row.distance for row in rows] == [0] * 30


def test_precinct_clustering_converges(spark, store, medium_dir):
    data = Dataset(spark, medium_dir)
    profiles_df = segments.build_precinct_profiles(
        counted_stats(data.stats, data.newest_election), min_registered=10
    )
    features = {row[:2]: np.array(row[3:]) for row in profiles_df.collect()}
    rows = segments.segment_precincts(store, profiles_df, segments=5).collect()

    points_by_segment = defaultdict(list)
    for row in rows:
        points_by_segment[row.segment].append(features[row[:2]])
    centroids = np.array(
        [np.mean(points_by_segment[segment], axis=0) for segment in range(5)]
    )
    stored_centroids = sorted(store.table("segment_centres").read().collect())
    assert np.array([row[2:] for row in stored_centroids]) == pytest.approx(centroids)

    points = np.array([features[row[:2]] for row in rows])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert [row.distance for row in rows] == pytest.approx(
        [dists[row.segment] for row, dists in zip(rows, distances)]
    )
    assert np.mean(distances.argmin(axis=1) == [row.segment for row in rows]) >= 0.95
    assert sum(row.distance**2 for row in rows) <= 0.7 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )
