"""Change data capture (CDC) for the roster: current state, version history and attributes as of election day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.dates import to_utc_date
from tallymap.functions.text import nulls_last
from tallymap.operators.joins import sort_merge_join
from tallymap.operators.skew import (
    HOT_KEY_ROWS,
    detect_hot_keys,
    salted_join,
    with_sequence,
)
from tallymap.plans.buckets import bucket_votes
from tallymap.plans.elections import Calendar
from tallymap.plans.voters import (
    birth_year,
    filter_valid_ids,
    build_participation_bitsets,
    roster_profiles,
)
from tallymap.schemas import PROFILE_FIELDS, REGISTRATION_FIELDS
from tallymap.session import materialize

_SECONDS_PER_HOUR = 3600
_CHANGE_COLUMNS = {
    "change_id": "bigint",
    "changed_at": "timestamp",
    "change_type": "string",
}


def is_registered() -> Column:
    """Return whether the person is registered after the change."""
    return F.col("change_type") != "remove"


def last_changes(changes: DataFrame, key: Sequence[str] = ("ncid",)) -> DataFrame:
    """Return the latest change per key by `changed_at`, breaking ties by the highest `change_id`."""
    order_cols = ["changed_at", "change_id"]
    struct_cols = [
        name
        for name in dict.fromkeys([*order_cols, *changes.columns])
        if name not in key
    ]
    return (
        changes.groupBy(*key)
        .agg(F.max(F.struct(*struct_cols)).alias("last"))
        .select(*key, "last.*")
    )


def snapshot_to_cdc_table(roster: DataFrame) -> DataFrame:
    """Convert a roster snapshot to a CDC target table with null change metadata columns."""
    null_change_cols = (
        F.lit(None).cast(data_type).alias(name)
        for name, data_type in _CHANGE_COLUMNS.items()
    )
    return filter_valid_ids(roster).select(*REGISTRATION_FIELDS, *null_change_cols)


def apply_changes(registrations: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into the CDC table, keeping only the latest change for each changed id.

    Removals are kept as tombstones, so a late-arriving older change cannot restore a removed registration.
    """
    incoming = filter_valid_ids(changes).select(*registrations.columns)
    is_snapshot = F.isnull("change_id")
    latest = materialize(
        last_changes(registrations.filter(~is_snapshot).unionByName(incoming))
    )
    return salted_join(
        registrations.filter(is_snapshot), latest.select("ncid"), "ncid", "left_anti"
    ).unionByName(latest)


def current_registrations(registrations: DataFrame) -> DataFrame:
    """Return the current roster from a CDC table, dropping tombstones and keeping each changed row's `change_id`."""
    return registrations.filter(F.isnull("change_id") | is_registered()).select(
        *REGISTRATION_FIELDS, "change_id"
    )


def first_profile(*order_cols: Column) -> Column:
    """Aggregate to a struct of the first row, ordered by `order_cols` and then by the profile fields, nulls last."""
    return F.min(
        F.struct(
            *order_cols,
            *(sort_col for field in PROFILE_FIELDS for sort_col in nulls_last(field)),
        )
    )


def diff_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the additions, updates and removals between two cleaned snapshots.

    Each id is deduplicated to its first profile, so duplicate rows have no effect. Updates list their `changed_fields`.
    """
    before, after = (
        filter_valid_ids(snapshot).groupBy("ncid").agg(first_profile().alias(name))
        for name, snapshot in (("before", old_snapshot), ("after", new_snapshot))
    )
    change_type = (
        F.when(F.isnull("before"), "add")
        .when(F.isnull("after"), "remove")
        .otherwise("update")
    )
    changed_fields = (
        F.when(~F.equal_null(f"before.{field}", f"after.{field}"), field)
        for field in PROFILE_FIELDS
    )
    return (
        before.join(after, "ncid", "full")
        .filter(~F.equal_null("before", "after"))
        .select(
            "ncid",
            change_type.alias("change_type"),
            *(f"after.{field}" for field in PROFILE_FIELDS),
            F.when(change_type == "update", F.concat_ws(",", *changed_fields)).alias(
                "changed_fields"
            ),
        )
    )


def registration_versions(
    changes: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Build numbered SCD Type 2 versions per id, each valid until the id's next change, which may be a removal."""
    valid_changes = filter_valid_ids(changes)
    sequenced = with_sequence(
        last_changes(valid_changes, key=("ncid", "changed_at")),
        key="ncid",
        order="changed_at",
        block=F.floor(F.unix_seconds("changed_at") / _SECONDS_PER_HOUR),
        counted=is_registered(),
        hot=detect_hot_keys(valid_changes, "ncid", hot_rows),
    )
    return sequenced.filter(is_registered()).select(
        "ncid",
        F.col("running_count").cast("int").alias("version_no"),
        "change_id",
        *PROFILE_FIELDS,
        F.col("changed_at").alias("valid_from"),
        F.col("next_value").alias("valid_to"),
    )


def monthly_churn(versions: DataFrame) -> DataFrame:
    """Count registrations gained and lost per month and county, with the running total at month end.

    A version counts as a gain at `valid_from` and a loss at `valid_to`. An update within the same county closes
    one version and opens the next at the same timestamp, so the two cancel out.
    """
    delta_cols = F.expr("stack(2, valid_from, 1, valid_to, -1)").alias(
        "instant", "step"
    )
    deltas = versions.select("ncid", "county_desc", delta_cols).dropna(subset="instant")
    net = (
        deltas.groupBy("ncid", "county_desc", "instant")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0)
    )

    month = F.trunc(to_utc_date("instant"), "month").alias("month")
    churn = net.groupBy(month, "county_desc").agg(
        F.count_if(F.col("step") > 0).alias("gained"),
        F.count_if(F.col("step") < 0).alias("lost"),
    )
    county_window = Window.partitionBy("county_desc").orderBy("month")
    return churn.withColumn(
        "registered_count", F.sum(F.col("gained") - F.col("lost")).over(county_window)
    )


def _profile_validity_ranges(
    roster: DataFrame, changes: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return profiles with their validity range in election positions: `since` (inclusive) to `until` (exclusive)."""
    dated = (
        filter_valid_ids(changes)
        .filter(is_registered())
        .withColumn("day", to_utc_date("changed_at").cast("string"))
    )
    in_range = dated.withColumn("since", calendar.first_position_from("day")).filter(
        F.col("since") < len(calendar)
    )

    # Only the latest change as of each election matters, so keep at most one row per id and election.
    next_since = F.lead("since", default=len(calendar)).over(
        Window.partitionBy("ncid").orderBy("since")
    )
    change_ranges = last_changes(
        in_range.drop("day"), key=("ncid", "since")
    ).withColumns({"until": next_since, "birth_year": birth_year(), "copies": F.lit(1)})

    first_change_positions = in_range.groupBy("ncid").agg(F.min("since").alias("until"))
    snapshot = sort_merge_join(
        roster_profiles(roster), first_change_positions, "ncid", "left"
    )
    snapshot = snapshot.withColumn("since", F.lit(0)).fillna({"until": len(calendar)})
    return snapshot.unionByName(change_ranges.select(*snapshot.columns))


def vote_counts_as_of(
    history: DataFrame, roster: DataFrame, changes: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count votes by each voter's attributes as of election day, using the snapshot before their first change."""
    voter_ranges = sort_merge_join(
        _profile_validity_ranges(roster, changes, calendar),
        build_participation_bitsets(history, calendar),
        "ncid",
    )
    return bucket_votes(
        voter_ranges,
        calendar,
        applies=F.col("position").between(F.col("since"), F.col("until") - 1),
    )
