"""Tests for record linkage on a roster with known duplicates. All names, addresses and phone numbers are synthetic."""

import random
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallymap.identity import agreement, duplicates, linkage, queries
from tallymap.plans.dataset import Dataset
from tests.support import to_multiset, fetch_sql_rows, write_tables


def generate_roster_with_duplicates(incomplete_forms):
    """Generate households in which some members register twice. IDs have the form `<person>-<registration>`.

    About one person in seven has the most common surname. With `incomplete_forms`, duplicates differ from
    the original record only by missing fields.
    """
    rng = random.Random(5)

    def generate_word():
        return "".join(rng.choices(string.ascii_uppercase, k=8))

    names = [generate_word() for _ in range(400)]

    def sample_name():
        return rng.choices(names, [1 / rank for rank in range(1, len(names) + 1)])[0]

    def generate_address():
        return {"street_address": f"1 {generate_word()} ST", "zip_code": "90000"}

    def generate_phone():
        return {"phone_number": f"555{rng.randrange(10**7):07}"}

    people = []
    for _ in range(1500):
        household = {"last_name": sample_name(), **generate_address()}
        landline = generate_phone()
        for _ in range(rng.randint(1, 4)):
            member = {
                "first_name": sample_name(),
                "middle_name": sample_name(),
                "birth_year": str(rng.randint(1940, 2005)),
            }
            people.append(
                household | member | rng.choice([landline, generate_phone(), {}])
            )

    mutations = [
        lambda person: generate_address(),
        lambda person: generate_phone(),
        lambda person: generate_address() | generate_phone(),
        lambda person: {"last_name": sample_name()},
        lambda person: {"first_name": person["first_name"][:-1], "middle_name": None},
    ]
    if incomplete_forms:
        mutations = [
            lambda person: {"middle_name": None},
            lambda person: {"middle_name": None, "phone_number": None},
        ]
    changes = {
        i: rng.choice(mutations)(people[i]) for i in rng.sample(range(len(people)), 200)
    }
    rows = [{"ncid": f"{i}-1", **person} for i, person in enumerate(people)]
    return rows + [
        {**people[i], **change, "ncid": f"{i}-2"} for i, change in changes.items()
    ]


@pytest.mark.parametrize(("incomplete_forms", "recall"), [(False, 0.9), (True, 0.95)])
def test_linkage_meets_precision_and_recall_thresholds(
    spark, store, tmp_path, incomplete_forms, recall
):
    rows = generate_roster_with_duplicates(incomplete_forms)
    rows += [*rows[:50], {"ncid": "bare"}]
    roster_df = Dataset(
        spark, write_tables(tmp_path / "tables", voter_roster=rows)
    ).roster
    linked_rows = linkage.link_records(store, roster_df, min_probability=0.9).collect()

    matches = [row for row in linked_rows if row.ncid != row.person_id]
    true_positives = sum(
        row.ncid.partition("-")[0] == row.person_id.partition("-")[0] for row in matches
    )
    assert true_positives / len(matches) >= 0.97
    assert true_positives / 200 >= recall
    assert all(
        row.match_probability >= 0.9 and row.id_count >= 2 for row in linked_rows
    )


def test_pattern_counts_match_pairwise_comparison(spark, odd_dir):
    records_df = agreement.hash_records(Dataset(spark, odd_dir).roster)

    def compare_field(left, right, field):
        hashes = [
            (left[f"{field}_{i}"], right[f"{field}_{i}"])
            for i in range(1, agreement.COMPARISON_LEVELS[field])
        ]
        return sum(a is not None and a == b for a, b in hashes)

    expected = np.zeros(
        (len(agreement.NULL_MASKS), *agreement.COMPARISON_LEVELS.values())
    )
    for left, right in combinations(records_df.collect(), 2):
        expected[
            left.gaps | right.gaps,
            *(
                compare_field(left, right, field)
                for field in agreement.COMPARISON_LEVELS
            ),
        ] += 1
    actual = agreement.count_patterns(
        agreement.count_records_per_key(agreement.find_shared_keys(records_df))
    )
    assert actual.ravel().tolist() == expected.ravel().tolist()


def test_term_frequencies_are_exact_for_every_frequent_address(spark, tmp_path):
    address_counts = {str(i): 11 + i % 3 for i in range(1100)}
    rows = [
        {"ncid": f"{address}-{member}", "street_address": address, "zip_code": "9"}
        for address, count in address_counts.items()
        for member in range(count)
    ]
    records_df = agreement.hash_records(
        Dataset(spark, write_tables(tmp_path, voter_roster=rows)).roster
    )
    keys = agreement.find_shared_keys(records_df)
    frequencies_df = linkage.compute_term_frequencies(
        keys, agreement.count_records_per_key(keys)
    ).join(records_df, "record")
    expected = {row["ncid"]: address_counts[row["street_address"]] - 1 for row in rows}
    assert dict(frequencies_df.select("ncid", "address").collect()) == expected


def test_linkage_checkpoints_fewer_key_rows_than_input_records(
    spark, store, tmp_path, monkeypatch
):
    rows = generate_roster_with_duplicates(incomplete_forms=False)
    df_class = type(spark.range(0))
    row_counts = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_count(df):
        checkpointed_df = original_checkpoint(df)
        if "key" in checkpointed_df.columns:
            row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_count)
    linkage.link_records(
        store,
        Dataset(spark, write_tables(tmp_path / "tables", voter_roster=rows)).roster,
        0.9,
    )
    assert 0 < sum(row_counts) < len(rows)


@pytest.mark.parametrize("crowded_rows", [1, 8, 1000])
def test_counts_and_anchors_are_exact_regardless_of_partitioning(
    spark, tmp_path, monkeypatch, crowded_rows
):
    monkeypatch.setattr(agreement, "POOL_ROWS", 100)
    rng = random.Random(7)
    choices = dict.fromkeys(
        ("last_name", "middle_name", "birth_year", "street_address", "phone_number"),
        "1112",
    )
    choices |= {
        "first_name": ["ANN", "ANNE", "BO"],
        "zip_code": "999",
        "ncid": string.ascii_letters + "é𝒵",
    }
    rows = [
        {field: rng.choice([*values, None]) for field, values in choices.items()}
        for _ in range(60)
    ]
    records_df = agreement.hash_records(
        Dataset(spark, write_tables(tmp_path, voter_roster=rows)).roster
    )

    hash_cols = {
        field: [f"{field}_{i}" for i in range(1, levels)]
        for field, levels in agreement.COMPARISON_LEVELS.items()
    }
    records = records_df.collect()
    groups = defaultdict(list)
    for pattern, levels in enumerate(agreement.AGREEMENT_PATTERNS):
        cols = [
            col
            for cols, level in zip(hash_cols.values(), levels)
            for col in cols[:level]
        ]
        for record in records:
            groups[pattern, *(record[col] for col in cols)].append(record)
    expected_anchors = Counter()
    for (pattern, *values), members in groups.items():
        for null_mask in {
            member.gaps for member in members if None not in values and pattern % 5 != 1
        }:
            ids = sorted(member.ncid for member in members if member.gaps == null_mask)
            links = (
                (member, ids[-1] if ids[0] == member.ncid else ids[0])
                for member in members
            )
            expected_anchors.update(
                (row.ncid, pattern, anchor, row.gaps | null_mask)
                for row, anchor in links
                if anchor != row.ncid
            )
    pair_counts = np.zeros(
        (len(agreement.NULL_MASKS), *agreement.COMPARISON_LEVELS.values())
    )
    for a, b in combinations(records, 2):
        levels = (
            sum(a[col] is not None and a[col] == b[col] for col in cols)
            for cols in hash_cols.values()
        )
        pair_counts[a.gaps | b.gaps, *levels] += 1

    keys = agreement.find_shared_keys(records_df, crowded_rows)
    assert (
        agreement.count_patterns(agreement.count_records_per_key(keys)).ravel().tolist()
        == pair_counts.ravel().tolist()
    )
    selected_patterns = [
        pattern
        for pattern in range(len(agreement.AGREEMENT_PATTERNS))
        if pattern % 5 != 1
    ]
    assert (
        to_multiset(agreement.find_key_anchors(keys, selected_patterns))
        == expected_anchors
    )


def test_fit_mixture_reports_non_convergence(monkeypatch, caplog):
    monkeypatch.setattr(linkage, "_MAX_ITERATIONS", 2)
    assert not linkage.fit_mixture(
        np.ones((len(agreement.NULL_MASKS), len(agreement.AGREEMENT_PATTERNS))), 100
    ).converged
    assert "has not converged" in caplog.text


def test_many_records_with_same_name_and_address_form_one_cluster(spark, tmp_path):
    person = dict(
        first_name="ANN",
        last_name="VELD",
        birth_year="1990",
        street_address="1 MAIN ST",
        zip_code="9",
    )
    rows = [{"ncid": f"P{i:04}", **person} for i in range(1500)]
    roster_df = Dataset(spark, write_tables(tmp_path, voter_roster=rows)).roster
    assert Counter(
        row[1:] for row in duplicates.cluster_duplicate_ids(roster_df).collect()
    ) == {("P0000", 1500): 1500}
    assert duplicates.find_similar_pairs(roster_df).count() == 1500 * 1499 // 2


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approx_crowded_addresses_is_within_error_bound(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    rows = fetch_sql_rows(
        data_dir, "SELECT street_address, zip_code FROM registrations"
    )
    exact = Counter(
        filter(
            all,
            (
                tuple(" ".join((part or "").upper().split()) for part in row)
                for row in rows
            ),
        )
    )
    tolerance = exact.total() * 0.0005

    estimates = queries.approx_crowded_addresses(spark, data_dir).collect()
    assert {address for address, count in exact.items() if count >= 2 * tolerance} <= {
        row[:2] for row in estimates
    }
    for row in estimates:
        assert exact[row[:2]] >= tolerance
        assert row.estimated_rows == pytest.approx(exact[row[:2]], abs=tolerance)
        assert row.total_rows == exact.total()
