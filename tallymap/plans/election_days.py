"""Election dates from the vote history, represented as DataFrames.

A large history contains many mistyped dates with only a vote or two. Each still counts as an election, so these
dates are never inlined into a query plan, and voter rows are never replicated per date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.dates import try_label_to_iso
from tallymap.functions.text import is_data_value
from tallymap.operators.reshape import sum_by_key
from tallymap.session import materialize


def distinct_election_dates(history: DataFrame) -> DataFrame:
    """Return one `election_date` row for each valid calendar date with at least one vote."""
    labels = history.groupBy("election_lbl").agg(
        F.bool_or(is_data_value("ncid")).alias("has_voter")
    )
    return labels.select(
        F.when(F.col("has_voter"), try_label_to_iso("election_lbl")).alias(
            "election_date"
        )
    ).dropna()


def with_election_positions(days: DataFrame) -> DataFrame:
    """Add the `position` of the first election on or after each distinct `day`, and the total number of `elections`.

    `is_election` flags the elections. With at most one row per date, a single-partition window is safe.
    """
    day_window = Window.orderBy("day")
    election_count = F.count_if("is_election")
    preceding = day_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return materialize(
        days.withColumns(
            {
                "position": election_count.over(preceding),
                "elections": election_count.over(unbounded),
            }
        )
    )


def cumulative_totals_by_election(
    deltas: DataFrame, key: Sequence[str], elections: DataFrame
) -> DataFrame:
    """Return each measure's cumulative sum per key and `election_date`, including deltas whose `day` is that date.

    A key has no rows before its first delta. Deltas are aggregated first, so only the totals are exploded.
    """
    daily = materialize(sum_by_key([*key, "day"], deltas))
    measures = daily.columns[len(key) + 1 :]
    day_flags = daily.selectExpr("day", "false AS is_election").union(
        elections.selectExpr("election_date", "true")
    )
    days = with_election_positions(
        day_flags.groupBy("day").agg(F.max("is_election").alias("is_election"))
    )

    election_deltas = sum_by_key(
        [*key, "position", "elections"],
        daily.join(days, "day").drop("day", "is_election"),
    )
    key_window = Window.partitionBy(*key).orderBy("position")
    totals = election_deltas.filter(F.col("position") < F.col("elections")).select(
        *key,
        *(F.sum(measure).over(key_window).alias(measure) for measure in measures),
        F.sequence(
            "position", F.coalesce(F.lead("position").over(key_window), "elections") - 1
        ).alias("positions"),
    )
    election_dates = days.filter("is_election").select(
        "position", F.col("day").alias("election_date")
    )
    exploded = totals.withColumn("position", F.explode("positions"))
    return exploded.join(election_dates, "position").select(
        "election_date", *key, *measures
    )
