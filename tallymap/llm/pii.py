"""Detect and redact personally identifiable information (PII) using only native Spark expressions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context keywords
raise or lower their score. No shuffle is required. The patterns use possessive quantifiers and match only from the
start of a run, so megabytes of letters or digits are scanned in linear time without overflowing the stack.
"""

import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.llm.expressions import let, running_totals
from tallymap.llm.tables import null_to_empty

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type: its pattern, validator, base score, and positive and negative context keywords."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting: tuple[str, ...] = ()
    doubting: tuple[str, ...] = ()


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def passes_luhn(number: Column) -> Column:
    """Return whether the digits in a string pass the Luhn checksum used for payment card numbers."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, string.digits, "0246813579"))
            .otherwise(digit)
            .try_cast("int")
        )

    terms = F.transform(F.split(F.reverse(_extract_digits(number)), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Return whether an account number (uppercase letters, digits and spaces) passes the ISO 7064 IBAN checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.position(char, F.lit(string.digits + string.ascii_uppercase)) - 1
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: _make_digit_count_validator(min_digits, max_digits)(
        match
    ) & passes_luhn(match)


def _is_valid_ipv4(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _has_letters_and_digits(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "carte",
    "karte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "téléphone",
    "telefon",
    "teléfono",
)
_REFERENCE_WORDS = ("order", "invoice", "serial", "tracking", "isbn")

# High-confidence patterns: negative context keywords cannot lower their score below MIN_SCORE.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: match.isNotNull(),
        0.9,
        ("email", "mail", "contact", "courriel", "correo"),
        ("example", "placeholder"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_valid_ipv4,
        0.75,
        ("ip", "host", "server", "address", "client"),
        ("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(16, 19),
        0.85,
        _CARD_WORDS,
        _REFERENCE_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_count_validator(8, 15),
        0.75,
        _PHONE_WORDS,
        _REFERENCE_WORDS,
    ),
)

# Except for IBANs, these resemble ordinary numbers or hashes and need a positive context keyword to reach MIN_SCORE.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        passes_mod97,
        0.85,
        ("iban", "account", "bank", "compte", "konto", "cuenta"),
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(13, 15),
        0.3,
        _CARD_WORDS,
        _REFERENCE_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![+(0-9])(?<![0-9][ .-])(?:\([0-9]{2,5}\) ?)?[0-9](?:[ .-]?[0-9])++",
        _make_digit_count_validator(7, 11),
        0.3,
        _PHONE_WORDS,
        _REFERENCE_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_valid_ssn,
        0.3,
        ("ssn", "social security", "taxpayer"),
        _REFERENCE_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        _has_letters_and_digits,
        0.3,
        ("token", "secret", "key", "apikey", "password", "bearer"),
        ("commit", "checksum", "public"),
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + EXTRA_RECOGNIZERS


def _match_score(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    """Score a validated match using context keywords in the text between it and the adjacent matches."""
    window_size = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(
        "\n", F.right(text_before, window_size), F.left(text_after, window_size)
    )
    score = F.lit(recognizer.score)
    for keywords, adjustment in (
        (recognizer.supporting, CONTEXT_BOOST),
        (recognizer.doubting, -CONTEXT_PENALTY),
    ):
        if keywords:
            has_keyword = context.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, keywords))})(?!\p{{L}})"
            )
            score += F.when(has_keyword, adjustment).otherwise(0.0)
    return F.round(F.least(score, F.lit(1.0)), 2)


def _validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return scored spans for the matches that pass the recognizer's validator.

    Spark does not report match offsets, so they are computed as cumulative sums of the match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                _match_score(recognizer, gaps[index], gaps[index + 1]).alias("score"),
            )
            return F.when(recognizer.confirm(matches[index]), span)

        offset_deltas = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.array_compact(
            F.transform(running_totals(offset_deltas, "int"), build_span)
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_if_matched
    )


def personal_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of PII spans (`kind`, `start`, `end`, `score`), ordered by recognizer and then by start.

    Offsets are in code points and `end` is exclusive. Matches of one kind are leftmost and non-overlapping.
    A match that fails validation is dropped without checking its substrings. Null and empty texts have no spans.
    """
    spans = F.concat(
        *(
            _validated_spans(null_to_empty(text), recognizer)
            for recognizer in recognizers
        )
    )
    return F.filter(spans, lambda span: span["score"] >= min_score)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with `[KIND]`. Overlapping spans are merged and use the first span's kind."""
    # UTF-32 allows constant-time indexing by code point. Prepending a byte order mark preserves any in the text.
    byte_order_mark = F.lit("\ufeff".encode("utf-32-be"))

    def to_boundary_events(span: Column) -> Column:
        kind = span["kind"].alias("kind")
        endpoints = ((span["start"], 1), (span["end"], -1))
        return F.array(
            *(
                F.struct(offset.alias("at"), F.lit(delta).alias("by"), kind)
                for offset, delta in endpoints
            )
        )

    def apply_redactions(utf32: Column, events: Column) -> Column:
        def render_segment(depth: Column, index: Column) -> Column:
            start = 4 * events[index]["at"]
            stop = F.coalesce(4 * F.get(events, index + 1)["at"], F.length(utf32))
            unredacted = F.decode(
                F.concat(byte_order_mark, F.substring(utf32, start + 1, stop - start)),
                "UTF-32",
            )
            label = F.format_string("[%s]", F.upper(events[index]["kind"]))
            return F.when(depth == 0, unredacted).when(
                (depth == 1) & (events[index]["by"] == 1), label
            )

        segments = F.transform(running_totals(events["by"], "int"), render_segment)
        return F.concat(F.left(text, events[0]["at"]), F.array_join(segments, ""))

    sorted_events = F.sort_array(F.flatten(F.transform(spans, to_boundary_events)))
    redacted = let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            sorted_events, lambda events: apply_redactions(utf32, events)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `personal_spans` and `redacted_text` columns derived from the `text` column of `docs`.

    Rows are processed independently, so duplicates and null ids need no special handling. Null text stays null.
    Existing columns with either output name are overwritten.
    """
    with_spans = docs.withColumn(
        "personal_spans", personal_spans("text", recognizers, min_score)
    )
    return with_spans.withColumn(
        "redacted_text", redact_spans(F.col("text"), F.col("personal_spans"))
    )
