"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from tallymap.llm import queries
from tallymap.llm.pii import redact_pii
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import physical_plan


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def run_redaction(spark, texts):
    return sorted(redact_pii(documents(spark, list(enumerate(texts)))).collect())


def test_base_spans_match_reference_on_fuzzed_text(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "0255",
        "256",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "(5)",
        "😀",
    ]
    fragments += [
        "+49 30 1234567",
        "é",
        "\n",
        " version ",
        " order ",
        " example ",
        "99999999999",
        "000000000000",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)
    ] + [None, "a@b.c_d@e.f"]
    for row in run_redaction(spark, texts):
        assert [
            span[:3] for span in row.personal_spans if span.kind in REFERENCE_RULES
        ] == reference_spans(row.text), row.text


def test_redaction_depends_on_checksums_and_context(spark):
    expected = {
        "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
        "pay to DE88 3704 0044 0532 0130 00 now": "pay to DE88 3704 0044 0532 0130 00 now",
        "Amex: 378282246310005": "Amex: [SHORT_CARD]",
        "Amex: 378282246310006": "Amex: 378282246310006",
        "just 378282246310005": "just 378282246310005",
        "call (030) 555-0100 😀": "call [LOCAL_PHONE] 😀",
        "call about order 555-0100": "call about order 555-0100",
        "123-45-6789 is my SSN": "[SSN] is my SSN",
        'token = "0a1b2c3d4e5f60718293a4b5"': 'token = "[SECRET]"',
        "commit 0a1b2c3d4e5f60718293a4b5": "commit 0a1b2c3d4e5f60718293a4b5",
        "😀 root@10.0.0.1\ufeff, 10.0.0.2": "😀 [EMAIL]\ufeff, [IP]",
        "": "",
        None: None,
    }
    assert {
        row.text: row.redacted_text for row in run_redaction(spark, expected)
    } == expected


def test_context_adjusts_confidence_score(spark):
    rows = run_redaction(
        spark, ["Version 1.2.3.4", "see 1.2.3.4", "server 1.2.3.4", "observer 1.2.3.4"]
    )
    assert [row.personal_spans[0].score for row in rows] == [0.55, 0.75, 1.0, 0.75]


def test_handles_long_character_runs_and_many_matches(spark):
    long_runs = "a" * 500_000 + " " + "7" * 500_000 + " x@y" + ".z" * 50_000
    many_matches = "é a@b.c " * 5000
    long_runs_row, many_matches_row = run_redaction(spark, [long_runs, many_matches])
    assert [span[:3] for span in long_runs_row.personal_spans] == [
        ("email", 1_000_002, len(long_runs))
    ]
    assert [span[:3] for span in many_matches_row.personal_spans] == reference_spans(
        many_matches
    )
    assert many_matches_row.redacted_text == "é [EMAIL] " * 5000


def test_handles_edge_cases(spark):
    docs = with_clashing_columns(documents(spark, [(None, "a@b.c")] * 2)).selectExpr(
        "*", "1 AS personal_spans"
    )
    assert (
        redact_pii(docs).select("score", "redacted_text").collect()
        == [("own score", "[EMAIL]")] * 2
    )
    assert run_redaction(spark, []) == []


def test_query_computes_counts_and_digests_without_python_udfs_or_shuffle(
    spark, medium_dir
):
    result = queries.personal_data(spark, medium_dir)
    assert not re.search("Python|Arrow|Exchange", physical_plan(result))
    rows_by_id = {row.doc_id: row for row in result.collect()}
    for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        spans, row = reference_spans(doc["text"]), rows_by_id.pop(doc["doc_id"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
    assert not rows_by_id
