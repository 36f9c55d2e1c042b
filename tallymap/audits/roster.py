"""Pre-build data quality checks for the roster: duplicate IDs and column profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.bitsets import to_bit_string, member_count
from tallymap.functions.rates import or_zero
from tallymap.functions.text import is_not_blank
from tallymap.operators.joins import sort_merge_join
from tallymap.plans.elections import Calendar
from tallymap.plans.voters import filter_valid_ids, build_participation_bitsets
from tallymap.schemas import REGISTRATION_FIELDS
from tallymap.session import literal_table


def find_duplicate_ids(
    roster: DataFrame, history: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return IDs with multiple roster rows and the `surplus_votes` that the duplicates add to turnout."""
    profiles = (
        filter_valid_ids(roster)
        .groupBy(*REGISTRATION_FIELDS)
        .agg(F.count("*").alias("copies"))
    )
    id_counts = profiles.groupBy("ncid").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("profile_count"),
        F.sum(F.when(F.col("county_desc").isNotNull(), F.col("copies"))).alias(
            "counted_rows"
        ),
    )
    elections_voted = member_count(to_bit_string("voted_in", len(calendar))).cast(
        "bigint"
    )
    return sort_merge_join(
        id_counts.filter(F.col("row_count") > 1),
        build_participation_bitsets(history, calendar),
        "ncid",
        "left",
    ).select(
        "ncid",
        "row_count",
        "profile_count",
        elections_voted.alias("elections_voted"),
        or_zero(elections_voted * (F.col("counted_rows") - 1)).alias("surplus_votes"),
    )


def profile_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute null, blank and distinct counts, maximum length and mode of each string column in one scan."""
    value = F.col("value")
    frequency = F.col("frequency")
    unpivoted = df.selectExpr(
        f"posexplode(array({', '.join(fields)})) AS (position, value)"
    )
    frequencies = unpivoted.groupBy("position", value).agg(
        F.count("*").alias("frequency")
    )

    is_populated = is_not_blank("value")
    profiles = frequencies.groupBy("position").agg(
        F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
        F.sum(F.when(value.isNotNull() & ~is_populated, frequency)).alias(
            "blank_count"
        ),
        F.count_if(is_populated).alias("distinct_count"),
        F.max(F.when(is_populated, F.length(value))).alias("max_length"),
        F.min(
            F.when(is_populated, F.struct((-frequency).alias("rarity"), value))
        ).alias("top"),
    )
    field_positions = literal_table(
        df.sparkSession, enumerate(fields), "position int, column_name string"
    )
    return field_positions.join(profiles, "position", "left").select(
        *field_positions.columns,
        *(
            or_zero(count_col).alias(count_col)
            for count_col in ("null_count", "blank_count", "distinct_count")
        ),
        "max_length",
        F.col("top.value").alias("top_value"),
        (-F.col("top.rarity")).alias("top_count"),
    )
