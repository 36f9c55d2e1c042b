import random
import re
import string
from collections import Counter, defaultdict

import duckdb
import pytest

from tallymap.llm import queries
from tallymap.llm.line_dedup import drop_shared_lines, build_keep_bitmaps
from tallymap.sql_specs import sql_spec
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import assert_same_table, to_multiset, physical_plan


def normalize_line(line):
    return line.strip(string.whitespace).encode().lower()


def reference_dedup(rows, min_documents, keep_first):
    occurrences = defaultdict(list)
    for doc_id, text in rows:
        for position, line in enumerate(text.split("\n")):
            occurrences[normalize_line(line)].append((doc_id, position))
    first_seen = {
        key: min(locations)
        for key, locations in occurrences.items()
        if key and len(dict(locations)) >= min_documents
    }
    for doc_id, text in rows:
        lines = text.split("\n")
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if normalize_line(line) not in first_seen
            or (keep_first and first_seen[normalize_line(line)] == (doc_id, position))
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def run_line_dedup(docs, *args, **kwargs):
    return to_multiset(
        drop_shared_lines(docs, *args, **kwargs).select(
            "row.doc_id", "row.text", "n_lines", "n_dropped"
        )
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_matches_reference_on_skewed_lines(spark, keep_first):
    rng = random.Random(2)
    variants = [
        "",
        " \t",
        "Ab",
        " aB\r",
        "\x0bab\x0c",
        "\u00a0ab",
        "É b",
        "é B",
        "é b",
        "K",
        "\u212a",
    ]

    def random_line():
        return rng.choices(
            ["Hot line", rng.choice(variants), f"line {rng.randrange(150)}"],
            [12, 0.5, 7],
        )[0]

    rows = [
        (
            doc_id,
            "\n".join(random_line() for _ in range(rng.choice([1, 3, 64, 65, 200]))),
        )
        for doc_id in range(-5, 60)
    ]
    rows.append((99, "only here\n" * 3000))
    assert run_line_dedup(documents(spark, rows), keep_first=keep_first) == Counter(
        reference_dedup(rows, 10, keep_first)
    )


def test_bitmaps_omit_unchanged_words_and_documents(spark):
    unique_lines = "".join(f"{number}\n" for number in range(129))
    docs = documents(spark, [(1, unique_lines + "same"), (2, "same"), (3, "other")])
    assert {
        row.document.id: row.keep for row in build_keep_bitmaps(docs, 2).collect()
    } == {1: {2: ~0b10}, 2: {0: ~0b1}}


def test_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice\nx"),
        (3, "twice\nx"),
        (3, "x\nreused"),
        (None, "x"),
        (None, "no id"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    expected = [
        (1, None, 1, 0),
        (2, "", 1, 0),
        (3, "reused", 2, 1),
        (None, "", 1, 1),
        (None, "no id", 1, 0),
    ]
    assert run_line_dedup(docs, 2) == Counter(expected + [(3, "twice", 2, 1)] * 2)
    assert to_multiset(drop_shared_lines(docs, 4).select("row.*")) == to_multiset(docs)
    assert not run_line_dedup(documents(spark, []))


def test_query_matches_sql_spec_without_python_udfs(spark, medium_dir):
    result = queries.shared_lines(spark, medium_dir)
    assert not re.search("Python|Arrow", physical_plan(result))
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
        assert_same_table(
            result.toArrow(), conn.sql(sql_spec("shared_lines")).to_arrow_table()
        )
