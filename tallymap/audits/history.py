"""Voting history audits: election labels and titles, reporting latency and anomalous votes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.functions.arrays import literal_array
from tallymap.functions.dates import (
    is_valid_date,
    try_label_to_iso,
    iso_year,
    label_to_iso,
    lenient_label_to_iso,
    reporting_delay,
)
from tallymap.functions.demographics import VOTING_AGE, age_in_year
from tallymap.functions.rates import or_zero
from tallymap.functions.text import is_not_blank, is_data_value, trim_to_null
from tallymap.operators.joins import sort_merge_join
from tallymap.plans.elections import Calendar
from tallymap.plans.voters import (
    birth_year,
    dated_records,
    filter_valid_ids,
    collect_vote_dates,
)
from tallymap.schemas import COUNTY_KEY

DEFAULT_LABEL_LIMIT = 15


def count_rows_by_label(raw_history: DataFrame, weight: str | None = None) -> DataFrame:
    """Count rows per raw election label, quotes included. If `weight` is given, sum that column instead."""
    row_count = F.sum(weight) if weight else F.count("*")
    return (
        raw_history.groupBy(trim_to_null("election_lbl").alias("election_lbl"))
        .agg(row_count.alias("row_count"))
        .dropna()
    )


def get_last_sorted_labels(
    histogram: DataFrame, limit: int = DEFAULT_LABEL_LIMIT
) -> DataFrame:
    """Return the top labels in descending string order, with a 1-based `position`. Malformed ones tend to rank first."""
    top_labels = histogram.orderBy(F.desc("election_lbl")).limit(limit)
    sorted_labels = F.sort_array(
        F.collect_list(F.struct("election_lbl", "row_count")), asc=False
    )
    ranked = top_labels.agg(sorted_labels.alias("labels")).select(
        F.posexplode("labels").alias("place", "label")
    )
    return ranked.select((F.col("place") + 1).alias("position"), "label.*")


def count_rows_matching_label(histogram: DataFrame, substring: str) -> DataFrame:
    """Return a single row with the count of history rows whose label contains `substring`."""
    matching_labels = histogram.filter(F.col("election_lbl").contains(substring))
    return matching_labels.agg(
        F.lit(substring).alias("text"), or_zero(F.sum("row_count")).alias("row_count")
    )


def audit_labels(history: DataFrame, calendar: Calendar, pattern: str) -> DataFrame:
    """Count rows and voters per cleaned label, with a `status` showing whether the build uses it and, if not, why."""
    label = F.col("election_lbl")
    iso_date = F.col("iso_date")
    label_counts = history.groupBy(label).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(F.when(is_data_value("ncid"), F.col("ncid"))).alias(
            "voter_count"
        ),
    )
    status = (
        F.when(label.isin(calendar.labels), "listed")
        .when(iso_date.isin(calendar.dates), "misspelt")
        .when(iso_date.isNotNull(), "unlisted")
        .otherwise("unreadable")
    )
    pattern_rows = F.when(label.contains(pattern), F.col("row_count")).otherwise(0)
    parsed_labels = label_counts.withColumns(
        {"pattern_rows": pattern_rows, "iso_date": lenient_label_to_iso("election_lbl")}
    )
    return parsed_labels.withColumn("status", status)


def summarize_election_titles(history: DataFrame) -> DataFrame:
    """Count records and distinct counties by election date and title."""
    valid_records = history.filter(is_valid_date("election_lbl"))
    return valid_records.groupBy(
        label_to_iso("election_lbl").alias("election_date"), "election_desc"
    ).agg(
        F.count("*").alias("record_count"),
        F.count_distinct(
            F.when(is_not_blank("county_desc"), F.col("county_desc"))
        ).alias("county_count"),
    )


def find_multi_county_votes(history: DataFrame) -> DataFrame:
    """Find votes reported by multiple counties. Only distinct counties are collected per vote, not full rows."""
    votes = (
        dated_records(history)
        .groupBy("ncid", "election_date")
        .agg(
            F.count("*").alias("record_count"),
            F.collect_set(trim_to_null("county_desc")).alias("reporters"),
        )
    )
    return votes.filter(F.size("reporters") > 1).select(
        "election_date",
        "ncid",
        "record_count",
        F.size("reporters").cast("bigint").alias("county_count"),
        F.array_join(F.sort_array("reporters"), "|").alias("counties"),
    )


def count_votes_by_deadline(history: DataFrame, deadlines: Sequence[int]) -> DataFrame:
    """Count the voters reported by each deadline (in days after the election), per election and county."""
    records = dated_records(history).withColumn(
        "county_desc", trim_to_null("county_desc")
    )
    votes = records.groupBy("ncid", *COUNTY_KEY).agg(
        F.min(reporting_delay()).alias("delay")
    )
    delay_counts = votes.groupBy(*COUNTY_KEY, "delay").agg(F.count("*").alias("votes"))
    on_time_votes = F.when(
        F.col("delay") <= F.col("days_after"), F.col("votes")
    ).otherwise(0)
    progress = (
        delay_counts.withColumn(
            "days_after", F.explode(literal_array(deadlines, "int"))
        )
        .groupBy(*COUNTY_KEY, "days_after")
        .agg(
            F.sum(on_time_votes).alias("reported_votes"),
            F.sum("votes").alias("final_votes"),
        )
    )
    return progress.withColumn(
        "reported_share", F.col("reported_votes") / F.col("final_votes")
    )


def _to_date_key(iso_date: Column) -> Column:
    return F.replace(iso_date, F.lit("-")).cast("bigint")


def find_votes_before_eligibility(history: DataFrame, roster: DataFrame) -> DataFrame:
    """Find votes cast before any roster row for the voter ID was eligible (registered, and at least 18 by year end).

    `reason` is the first that applies to all rows: `impossible_birth_year` (after the election, so a placeholder),
    `under_age` or `registered_later`. It is `mixed` if the rows fail different checks. An unparseable birth year
    or registration date is not treated as a violation.
    """
    year_of_birth = or_zero(birth_year()).cast("bigint")
    registration_date_key = or_zero(_to_date_key(try_label_to_iso("registr_dt")))
    eligibility = (
        filter_valid_ids(roster)
        .groupBy("ncid")
        .agg(
            F.min(year_of_birth).alias("earliest_birth_year"),
            F.min(registration_date_key).alias("earliest_registration"),
            F.min(
                F.greatest(registration_date_key, (year_of_birth + VOTING_AGE) * 10_000)
            ).alias("first_voting_day"),
        )
    )
    election_date_key = _to_date_key(F.col("election_date"))
    max_age = age_in_year(iso_year("election_date"), F.col("earliest_birth_year"))
    reason = (
        F.when(max_age < 0, "impossible_birth_year")
        .when(max_age < VOTING_AGE, "under_age")
        .when(F.col("earliest_registration") > election_date_key, "registered_later")
        .otherwise("mixed")
    )
    votes = sort_merge_join(
        collect_vote_dates(history), eligibility, "ncid"
    ).withColumn("election_date", F.explode("voted_on"))
    return votes.filter(election_date_key < F.col("first_voting_day")).select(
        "election_date", "ncid", reason.alias("reason")
    )
