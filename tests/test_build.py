"""Tests for build jobs and CLI commands on flat files, with hand-computed results. All records are synthetic."""

import logging
from collections import Counter
from contextlib import ExitStack
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from tallymap.cli import main
from tallymap.errors import InputError
from tallymap.functions.demographics import ADULT_AGE_GROUPS, INVALID_AGE_GROUP
from tallymap.jobs import build
from tallymap.jobs.queries import publish_selected_elections
from tallymap.plans.dataset import OUTPUT_SETTING
from tallymap.plans.elections import Calendar, Election
from tallymap.schemas import (
    HISTORY_FIELDS,
    HISTORY_FILE,
    PROFILE_FIELDS,
    ROSTER_FIELDS,
    ROSTER_FILE,
    STATS_FIELDS,
)
from tallymap.sources.delimited import MAX_LINE_BYTES
from tallymap.sources.store import Store
from tallymap.sql_specs import sql_spec
from tests.odd_rows import feature
from tests.support import (
    assert_same_table,
    to_multiset,
    read_csv_export,
    physical_plan,
    run_duckdb,
    shuffle_keys,
)

YOUNG, MIDDLE, SENIOR, OLDEST = ADULT_AGE_GROUPS
OTHER_CODES = {"race_code": "W", "ethnic_code": "NL", "sex_code": "F"}

ROSTER = [
    ("V01", "ash", "DEM", "2007"),  # Age 18 in 2025 but 17 in 2024
    ("V02", "ASH", "DEM", "2000"),
    ("V03", "ASH", "DEM", "1999"),
    ("V04", "ASH", "DEM", "1985"),
    ("V05", "BIRCH", "REP", "1984"),
    ("V06", "BIRCH", "REP", "1960"),
    ("V07", "BIRCH", "REP", "1959"),
    ("V08", "BIRCH", "REP", ""),
    ("V09", "BIRCH", "REP", "xx"),
    ("V10", "ASH", "DEM", "1990"),
    ("V10", "CEDAR", "DEM", "1990"),  # Duplicate ID in a county with no denominator
    ("V11", "ASH", None, "1990"),
    ("V12", "ASH", "", "1990"),
    ("V13", None, "DEM", "1990"),
]
HISTORY = [
    *((f"V{i:02}", "ASH", "11/04/2025") for i in (1, 2, 3, 4, 5, 7, 10, 11, 12, 13)),
    ("", "ASH", "11/04/2025"),
    *((ncid, "BIRCH", "11/04/2025") for ncid in ("V02", "V06", "V08")),
    *((ncid, None, "11/04/2025") for ncid in ("V07", "V09")),
    ("V99", "CEDAR", "11/04/2025"),
    ("V01", "ASH", "11/05/2024"),
    ("V03", "ASH", "11/05/2024"),
    ("V02", "ASH", "11/5/2024"),
    ("V04", "ASH", "03/05/2024"),
]
STATS = {
    "20251104": [
        ("ASH", "11/04/2025", "voter", "DEM", YOUNG, "3"),
        ("ash", "11/04/2025", "Voter", "DEM", YOUNG, "1"),
        ("ASH", "11/04/2025", "voter", "DEM", MIDDLE, "2"),
        ("ASH", "11/04/2025", "voter", None, MIDDLE, "5"),
        ("ASH", "11/04/2025", "voter", "", MIDDLE, "2"),
        ("BIRCH", "11/04/2025", "voter", "REP", SENIOR, "8"),
        ("BIRCH", "11/04/2025", "voter", "REP", OLDEST, "0"),
        ("BIRCH", "11/04/2025", "voter", "REP", INVALID_AGE_GROUP, "4"),
        ("DOGWOOD", "11/04/2025", "voter", "UNA", MIDDLE, "10"),
        ("ASH", "11/04/2025", "history", "DEM", YOUNG, "99"),
        ("ASH", "11/05/2024", "voter", "DEM", YOUNG, "50"),
        ("ASH", "11/04/2025", "voter", "DEM", YOUNG, "n/a"),
    ],
    "20241105": [("ASH", "11/05/2024", "voter", "DEM", YOUNG, "4")],
    "20221108": [("ASH", "11/08/2022", "voter", "DEM", YOUNG, "6")],
    "latest": [("ASH", "11/04/2025", "voter", "DEM", YOUNG, "77")],
}

# Expected turnout rows, in export order.
TURNOUT = [
    ("2022-11-08", "ASH", "DEM", YOUNG, 6, 0, 0.0),
    ("2024-11-05", "ASH", "DEM", YOUNG, 4, 1, 0.25),
    ("2025-11-04", "ASH", "", MIDDLE, 2, 1, 0.5),
    ("2025-11-04", "ASH", "DEM", YOUNG, 4, 2, 0.5),
    ("2025-11-04", "ASH", "DEM", MIDDLE, 2, 3, 1.5),
    ("2025-11-04", "ASH", None, MIDDLE, 5, 0, 0.0),
    ("2025-11-04", "BIRCH", "REP", SENIOR, 8, 2, 0.25),
    ("2025-11-04", "BIRCH", "REP", INVALID_AGE_GROUP, 4, 2, 0.5),
    ("2025-11-04", "BIRCH", "REP", OLDEST, 0, 1, None),
    ("2025-11-04", "DOGWOOD", "UNA", MIDDLE, 10, 0, 0.0),
]


def write_tsv_file(path, file_fields, row_fields, rows):
    records = [
        dict(zip(file_fields, file_fields)),
        *(OTHER_CODES | dict(zip(row_fields, row)) for row in rows),
    ]
    quoted_rows = (
        [
            "" if record.get(field) is None else f'"{record[field]}"'
            for field in file_fields
        ]
        for record in records
    )
    path.write_text("".join("\t".join(values) + "\r\n" for values in quoted_rows))


def append(path, line):
    with Path(path).open("ab") as file:
        file.write(line + b"\n")


def read_turnout_rows(store):
    return to_multiset(build.get_turnout_table(store).read().drop(*OTHER_CODES))


def columns(rows, *names):
    return [tuple(row[name] for name in names) for row in rows]


@pytest.fixture
def inputs(tmp_path):
    delivery_dir = tmp_path / "deliveries" / "first"
    delivery_dir.mkdir(parents=True)
    write_tsv_file(
        delivery_dir / HISTORY_FILE,
        HISTORY_FIELDS,
        ("ncid", "county_desc", "election_lbl"),
        HISTORY,
    )
    write_tsv_file(
        delivery_dir / ROSTER_FILE,
        ROSTER_FIELDS,
        ("ncid", "county_desc", "party_cd", "birth_year"),
        ROSTER,
    )
    stats_fields = (
        "county_desc",
        "election_date_raw",
        "stats_type",
        "party_cd",
        "age_group",
        "total_voters",
    )
    for suffix, rows in STATS.items():
        write_tsv_file(
            delivery_dir / f"voter_stats_{suffix}.txt", STATS_FIELDS, stats_fields, rows
        )
    (delivery_dir / "voter_stats_20231003.txt").touch()
    return build.InputFiles(
        str(delivery_dir / HISTORY_FILE),
        str(delivery_dir / ROSTER_FILE),
        str(delivery_dir),
    )


def test_build_all_and_map_commands_end_to_end(store, inputs, tmp_path, caplog):
    path_args = [
        "--history",
        inputs.history,
        "--roster",
        inputs.roster,
        "--stats",
        inputs.stats,
    ]
    assert main(["build-all", *path_args, "--output", store.root]) == 0
    assert "Ignoring voter_stats_latest.txt" in caplog.text
    assert read_turnout_rows(store) == Counter(TURNOUT)
    exported_keys = columns(
        read_csv_export(store, "turnout_csv"),
        "election_date",
        "county_desc",
        "party_cd",
        "age_group",
    )
    assert exported_keys == [
        tuple(value or "" for value in bucket[:4]) for bucket in TURNOUT
    ]
    assert [tuple(row.values()) for row in read_csv_export(store, "qa_summary")] == [
        ("2022-11-08", "11/08/2022", "0", "0", "0.0", "0", "0.0"),
        ("2023-10-03", "10/03/2023", "0", "0", "0.0", "0", "0.0"),
        ("2024-11-05", "11/05/2024", "2", "0", "0.0", "0", "0.0"),
        ("2025-11-04", "11/04/2025", "15", "2", str(2 / 15), "3", str(3 / 13)),
    ]

    (tmp_path / "map.geojson").write_text(
        f'{{"features": [{feature("Ash", None)}, {feature("Elm", None)}]}}'
    )
    path_args = [
        "--turnout-csv",
        f"{store.root}/turnout_csv",
        "--features",
        str(tmp_path / "map.geojson"),
    ]
    assert (
        main(["map", *path_args, "--election", "11/5/2024", "--output", store.root])
        == 0
    )
    layer_df = (
        store.table("map_layer")
        .read()
        .select("election_date", "county_name", "turnout", "fill_color")
    )
    assert to_multiset(layer_df) == {
        ("2024-11-05", "Ash", 0.25, "#fdcab5"): 32,
        ("2024-11-05", "Elm", None, "#cccccc"): 32,
    }


def test_build_one_election_writes_turnout_and_audit_reports(store, inputs, caplog):
    caplog.set_level(logging.INFO, "tallymap")
    renamed_path = Path(inputs.stats, "voter_stats_20251104.txt").rename(
        Path(inputs.stats, "counts.tsv")
    )
    build.build_one_election(
        store, replace(inputs, stats=str(renamed_path)), Election.parse("11/4/2025")
    )

    assert read_turnout_rows(store) == Counter(TURNOUT[2:])
    assert sorted(columns(read_csv_export(store, "unmatched_voters"), "ncid")) == [
        ("V13",),
        ("V99",),
    ]
    conflicts = columns(
        read_csv_export(store, "county_conflicts"),
        "ncid",
        "voted_county_desc",
        "reg_county_desc",
    )
    assert sorted(conflicts) == [
        ("V05", "ASH", "BIRCH"),
        ("V07", "ASH", "BIRCH"),
        ("V10", "ASH", "CEDAR"),
    ]
    assert [tuple(row.values()) for row in read_csv_export(store, "coverage")] == [
        ("2025-11-04", "8", "6", "2", "35", "11", str(11 / 35), "1")
    ]
    assert read_csv_export(store, "last_labels")[1] == {
        "position": "2",
        "election_lbl": '"11/5/2024"',
        "row_count": "1",
    }
    assert "labels_with_year: text=2025, row_count=17" in caplog.text


def test_both_builds_count_and_report_skipped_lines(store, inputs, caplog):
    append(
        inputs.history, "\tASH\t\t11/04/2025\tMUÑOZ\t\t\t\t\t\tV01\n".encode("latin-1")
    )
    append(inputs.roster, b"x" * (MAX_LINE_BYTES + 1))
    single_election_inputs = replace(
        inputs, stats=f"{inputs.stats}/voter_stats_20251104.txt"
    )
    for run_build in (
        lambda: build.build_all_elections(store, inputs),
        lambda: build.build_one_election(
            store, single_election_inputs, Election("2025-11-04")
        ),
    ):
        caplog.clear()
        run_build()
        assert "Skipped 1 undecodable lines of the history" in caplog.text
        assert [
            tuple(row.values()) for row in read_csv_export(store, "skipped_totals")
        ] == [
            ("history", "empty", "1"),
            ("history", "undecodable", "1"),
            ("roster", "oversize", "1"),
        ]


def test_build_shuffles_each_join_side_once_and_handles_key_skew(spark, store, inputs):
    def inspect_join_plan():
        no_broadcast_session = spark.newSession()
        no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        person_files = build.PersonFiles.read(no_broadcast_session, inputs)
        return person_files, shuffle_keys(
            physical_plan(person_files.pairs(Calendar([Election("2025-11-04")])))
        )

    assert inspect_join_plan()[1] == ["ncid", "ncid"]
    for path in (inputs.history, inputs.roster):
        append(path, b"\n".join([Path(path).read_bytes().splitlines()[1]] * 200_000))
    person_files, keys = inspect_join_plan()
    assert (
        person_files.history_census.hot_ids
        == person_files.roster_census.hot_ids
        == ["V01"]
    )
    assert keys == [
        "ncid",
        "ncid",
        f"ncid, {', '.join(PROFILE_FIELDS)}",
        "ncid, election_date",
    ]
    build.build_all_elections(store, inputs)
    assert (
        "2025-11-04",
        "ASH",
        "DEM",
        YOUNG,
        4,
        200_002,
        50_000.5,
    ) in read_turnout_rows(store)


def test_build_does_not_reread_inputs_after_profiling(
    spark, store, inputs, monkeypatch
):
    def truncate_inputs_then_match(*args, match_pairs=build.match_pairs):
        for path in (inputs.history, inputs.roster):
            Path(path).write_text("")
        return match_pairs(*args)

    monkeypatch.setattr(build, "match_pairs", truncate_inputs_then_match)
    persisted_ids_before = set(spark._jsc.getPersistentRDDs())
    build.build_all_elections(store, inputs)
    assert read_turnout_rows(store) == Counter(TURNOUT)
    assert set(spark._jsc.getPersistentRDDs()) <= persisted_ids_before


def test_single_pass_read_matches_two_pass_read(spark, inputs):
    calendar = Calendar([Election("2025-11-04")])
    for path in (inputs.history, inputs.roster):
        append(path, b"\n".join([Path(path).read_bytes().splitlines()[1]] * 200_000))
        append(path, b"\n\xf1 undecodable\ntoo\tshort")  # Intentionally malformed lines
    two_pass = build.PersonFiles.read(spark, inputs)
    with ExitStack() as stack:
        single_pass = build.PersonFiles.read(
            spark, inputs, only=calendar, keep_until=stack
        )
        assert to_multiset(single_pass.pairs(calendar)) == to_multiset(
            two_pass.pairs(calendar)
        )
        assert set(to_multiset(single_pass.history.select("election_lbl"))) == {
            ('"11/04/2025"',),
            (None,),
        }
    for file_profile in (
        single_pass.history_census,
        single_pass.roster_census,
        two_pass.history_census,
        two_pass.roster_census,
    ):
        assert (file_profile.skipped, file_profile.hot_ids) == (
            {"empty": 1, "undecodable": 1},
            ["V01"],
        )


def test_publish_overwrites_site_csv_with_selected_elections(
    store, inputs, tmp_path, caplog
):
    site_dir = tmp_path / "site" / "data"
    path_args = [
        "--history",
        inputs.history,
        "--roster",
        inputs.roster,
        "--stats",
        inputs.stats,
        "--output",
        store.root,
    ]
    command = [
        "publish",
        *path_args,
        "--csv",
        str(site_dir / "turnout.csv"),
        "--qa-folder",
        str(site_dir / "qa"),
    ]

    def read_first_columns():
        published_files = (site_dir / "turnout.csv", site_dir / "qa" / build.QA_FILE)
        return [
            [line.split(",")[0] for line in file.read_text().splitlines()]
            for file in published_files
        ]

    assert main(command) == 0
    assert read_first_columns()[0] == [
        "election_date",
        *(bucket[0] for bucket in TURNOUT),
    ]
    append(f"{inputs.stats}/voter_stats_20251104.txt", b"malformed, but not selected")
    assert main([*command, "--pattern", "voter_stats_2024*.txt"]) == 0
    assert main([*command, "--pattern", "voter_stats_1999*.txt"]) == 1
    assert "matches voter_stats_1999*.txt" in caplog.records[-1].message
    assert read_first_columns() == [["election_date", "2024-11-05"]] * 2
    assert sorted(path.name for path in site_dir.iterdir()) == ["qa", "turnout.csv"]


def test_publishing_twice_reads_each_input_once(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        build, "read_lines", read_lines_spy := Mock(wraps=build.read_lines)
    )
    published_df = publish_selected_elections(spark, odd_dir)
    assert read_lines_spy.call_count == 3
    assert_same_table(
        published_df.toArrow(),
        run_duckdb(odd_dir, sql_spec("selected_elections_turnout")),
    )


def test_builds_with_shared_reader_match_independent_builds(store, inputs, tmp_path):
    shared_reader = build.LedgerReader(store.spark)
    baseline_store = Store(store.spark, str(tmp_path / "separate"))
    append(inputs.history, b"\n\xf1 undecodable")
    (tmp_path / "nobody.txt").touch()
    for input_files, pattern in (
        (inputs, "voter_stats_202[35]*.txt"),
        (
            inputs,
            "voter_stats_2025*.txt",
        ),  # Already aggregated; includes null keys and duplicate IDs
        (inputs, "voter_stats_latest.txt"),  # Selects no elections
        (inputs, "voter_stats_202[45]*.txt"),  # Adds one new election
        (replace(inputs, roster=str(tmp_path / "nobody.txt")), "voter_stats_2025*.txt"),
    ):
        build.build_all_elections(store, input_files, pattern, shared_reader)
        build.build_all_elections(baseline_store, input_files, pattern)
        assert read_turnout_rows(store) == read_turnout_rows(baseline_store)
        for name in ("turnout_csv", "qa_summary", "coverage", "skipped_totals"):
            assert read_csv_export(store, name) == read_csv_export(baseline_store, name)


def test_compare_reports_added_removed_and_changed_buckets(store, inputs, tmp_path):
    earlier_store, later_store = (
        Store(store.spark, str(tmp_path / name)) for name in ("earlier", "later")
    )
    build.build_all_elections(earlier_store, inputs, "voter_stats_202[25]*.txt")
    append(inputs.roster, Path(inputs.roster).read_bytes().splitlines()[1])
    build.build_all_elections(later_store, inputs, "voter_stats_202[45]*.txt")
    assert (
        main(
            [
                "compare",
                "--earlier-build",
                earlier_store.root,
                "--later-build",
                later_store.root,
                "--output",
                store.root,
            ]
        )
        == 0
    )
    changes = columns(
        read_csv_export(store, "revisions"),
        "election_date",
        "revision",
        "registered_change",
        "voted_change",
    )
    assert sorted(changes) == [
        ("2022-11-08", "removed", "-6", "0"),
        ("2024-11-05", "added", "4", "1"),
        ("2025-11-04", "changed", "0", "1"),
    ]


def test_malformed_stats_file_fails_build_before_publishing(store, inputs):
    append(f"{inputs.stats}/voter_stats_20241105.txt", b"too\tshort")
    with pytest.raises(InputError, match="voter_stats_20241105.txt"):
        build.build_all_elections(store, inputs)
    assert not Path(store.root).exists()


@pytest.mark.parametrize("missing", ["history", "roster", "stats"])
def test_missing_input_fails_and_logs_path(store, inputs, missing, caplog):
    invalid_inputs = replace(inputs, **{missing: f"{store.root}/nowhere"})
    path_args = [
        "--history",
        invalid_inputs.history,
        "--roster",
        invalid_inputs.roster,
        "--stats",
        invalid_inputs.stats,
    ]
    assert main(["build-all", *path_args, "--output", store.root]) == 1
    assert "nowhere" in caplog.records[-1].message


def test_build_deliveries_quarantines_bad_lines_and_fails_only_affected_election(
    store, inputs, caplog
):
    append(inputs.history, b"\n\xf1 undecodable")
    append(inputs.roster, b"x" * (MAX_LINE_BYTES + 1))
    second_delivery_dir = Path(inputs.stats).with_name("second")
    second_delivery_dir.mkdir()
    append(second_delivery_dir / "voter_stats_20241105.txt", b"\t" * 12)

    assert (
        main(
            [
                "build-deliveries",
                "--deliveries",
                str(second_delivery_dir.parent),
                "--output",
                store.root,
            ]
        )
        == 0
    )
    assert read_turnout_rows(store) == Counter(
        bucket for bucket in TURNOUT if bucket[0] != "2024-11-05"
    )
    assert read_csv_export(store, "failed_elections") == [
        {"election_date": "2024-11-05"}
    ]
    assert to_multiset(store.table("stats_rejected").read()) == {
        ("second", "voter_stats_20241105.txt", "wide", 1): 1
    }
    quarantined_rows = to_multiset(store.table("history_quarantine").read())
    assert quarantined_rows == {
        ("first", HISTORY_FILE, "undecodable", b"\xf1 undecodable"): 1
    }
    assert sorted(
        columns(
            read_csv_export(store, "skipped_lines"),
            "file_name",
            "reason",
            "skipped_lines",
        )
    ) == [
        (HISTORY_FILE, "empty", "1"),
        (HISTORY_FILE, "undecodable", "1"),
        (ROSTER_FILE, "oversize", "1"),
    ]
    assert "Election 2024-11-05 failed" in caplog.text
    assert "Ignoring voter_stats_latest.txt" in caplog.text


def test_query_with_missing_tables_fails_and_logs_path(store, caplog):
    assert (
        main(
            [
                "query",
                "election_voters",
                "--tables",
                f"{store.root}/nowhere",
                "--output",
                store.root,
            ]
        )
        == 1
    )
    assert "nowhere" in caplog.records[-1].message


def test_query_command_passes_typed_options(spark, store, odd_dir):
    assert (
        main(
            [
                "query",
                "county_rankings",
                "--tables",
                odd_dir,
                "--k",
                "2",
                "--output",
                store.root,
            ]
        )
        == 0
    )
    assert spark.conf.get(OUTPUT_SETTING, None) is None
    assert set(
        columns(read_csv_export(store, "county_rankings/result"), "position")
    ) == {("1",), ("2",)}


@pytest.mark.parametrize("text", ["11/04/2025", "11/4/2025", "2025-11-04", "20251104"])
def test_election_parses_supported_date_formats(text):
    election = Election.parse(text)
    assert (election.date, election.label, election.year) == (
        "2025-11-04",
        "11/04/2025",
        2025,
    )
    assert Election.of_stats_file(election.stats_file) == election


@pytest.mark.parametrize(
    "name",
    ["voter_stats_202511.txt", "voter_stats_20251104.zip", "Voter_stats_20251104.txt"],
)
def test_of_stats_file_returns_none_for_invalid_name(name):
    assert Election.of_stats_file(name) is None
