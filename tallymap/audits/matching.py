"""Audits of the voter-to-roster join: unmatched voters and county conflicts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.dates import iso_to_label, iso_year
from tallymap.functions.demographics import age_group, age_in_year
from tallymap.functions.rates import or_zero
from tallymap.functions.text import trim_to_null
from tallymap.operators.joins import sort_merge_join
from tallymap.operators.reshape import replicate_rows, sum_by_key
from tallymap.plans.elections import Calendar
from tallymap.plans.voters import filter_valid_ids
from tallymap.schemas import BUCKET_KEY


def match_pairs(voters: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join voters to roster profiles, adding each pair's age group, vote count and conflict count."""
    pair_count = F.coalesce("copies", F.lit(1))
    return sort_merge_join(voters, profiles, "ncid", "left").withColumns(
        {
            "age_group": age_group(
                age_in_year(iso_year("election_date"), F.col("birth_year"))
            ),
            "voted_count": pair_count,
            "conflict_count": F.when(
                F.col("voted_county_desc") != F.col("county_desc"), pair_count
            ),
        }
    )


def build_match_counts(pairs: DataFrame) -> DataFrame:
    """Select the bucket key and unaggregated `voted_count` and `conflict_count`. Unmatched voters have a null county.

    The turnout table and its audits need only these columns, so a build with several outputs joins only once.
    """
    return pairs.select(*BUCKET_KEY, "voted_count", "conflict_count")


def aggregate_match_counts(pairs: DataFrame) -> DataFrame:
    """Sum `build_match_counts` by bucket, keeping separate rows by ID for unmatched voters and county conflicts."""
    is_exception = ~(F.col("voted_county_desc") == F.col("county_desc")).eqNullSafe(
        True
    )
    voter_columns = ("ncid", "voted_county_desc")
    masked = pairs.withColumns(
        {column: F.when(is_exception, F.col(column)) for column in voter_columns}
    )
    return sum_by_key(
        (*BUCKET_KEY, *voter_columns),
        masked.select(*build_match_counts(pairs).columns, *voter_columns),
    )


def extract_match_exceptions(match_counts: DataFrame) -> DataFrame:
    """Expand the voter-level rows of `aggregate_match_counts` to one row per voter-roster pair.

    The result can be passed to `filter_unmatched_voters` and `filter_county_conflicts`.
    """
    exceptions = match_counts.dropna(subset="ncid").withColumnRenamed(
        "county_desc", "reg_county_desc"
    )
    return replicate_rows(exceptions, "voted_count")


def summarize_matches(match_counts: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one QA row per calendar election, counting voter-roster pairs, unmatched pairs and county conflicts."""
    total, dropped, conflicts = map(
        or_zero, ("voted_count", "unmatched_count", "conflict_count")
    )
    unmatched_count = F.when(F.col("county_desc").isNull(), F.col("voted_count")).alias(
        "unmatched_count"
    )
    counts = match_counts.select(
        "election_date", "voted_count", unmatched_count, "conflict_count"
    )
    return sum_by_key(
        ["election_date"], counts, calendar.table(match_counts.sparkSession)
    ).select(
        "election_date",
        iso_to_label("election_date").alias("election_lbl"),
        total.alias("total_voted_ncids"),
        dropped.alias("join_mismatches_dropped"),
        or_zero(F.try_divide(dropped, total)).alias("join_mismatch_rate"),
        conflicts.alias("county_mismatches_kept"),
        or_zero(F.try_divide(conflicts, total - dropped)).alias("county_mismatch_rate"),
    )


def filter_unmatched_voters(enriched_voters: DataFrame) -> DataFrame:
    """Return voters excluded from turnout because they have no roster match or their roster county is null."""
    return enriched_voters.filter(F.col("reg_county_desc").isNull()).select(
        "election_date", "ncid", "voted_county_desc"
    )


def filter_county_conflicts(enriched_voters: DataFrame) -> DataFrame:
    """Return voters whose reporting and registration counties differ. Turnout uses the registration county."""
    conflicts = enriched_voters.filter(
        F.col("voted_county_desc") != F.col("reg_county_desc")
    )
    return conflicts.select(
        "election_date", "ncid", "voted_county_desc", "reg_county_desc"
    )


def compute_county_flows(voters: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute gross and net flows per election of voters who voted in `from_county` but are registered in `to_county`."""
    origins = voters.select(
        "election_date", "ncid", trim_to_null("voted_county_desc").alias("from_county")
    )
    destinations = (
        filter_valid_ids(roster)
        .select("ncid", trim_to_null("county_desc").alias("to_county"))
        .distinct()
    )
    county_columns = ("from_county", "to_county")
    cross_county_voters = sort_merge_join(origins, destinations, "ncid").filter(
        F.col("from_county") != F.col("to_county")
    )
    flows = cross_county_voters.groupBy("election_date", *county_columns).agg(
        F.count("*").alias("voter_count")
    )

    county_pair_window = Window.partitionBy(
        "election_date", F.least(*county_columns), F.greatest(*county_columns)
    )
    flows = flows.withColumn(
        "reverse_count",
        F.sum("voter_count").over(county_pair_window) - F.col("voter_count"),
    )
    return flows.withColumn("net_flow", F.col("voter_count") - F.col("reverse_count"))
