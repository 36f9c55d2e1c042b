"""Rule-based detection of people registered under multiple ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.functions.text import composite_key, fold
from tallymap.operators.components import (
    connected_components,
    link_to_anchors,
    with_component_sizes,
)
from tallymap.operators.edits import one_edit_pairs
from tallymap.operators.skew import salted_join
from tallymap.operators.summaries import frequent_values
from tallymap.plans.voters import birth_year, filter_valid_ids
from tallymap.session import materialize

# Join output grows quadratically with the rows per name, so salt a name well before its input rows would fill a task.
_HOT_NAME_ROW_THRESHOLD = 1000


def normalize_identity_fields(roster: DataFrame) -> DataFrame:
    """Select and normalize the identity fields of each roster row. Invalid values become null."""
    phone = fold("phone_number")
    return filter_valid_ids(roster).select(
        "ncid",
        *(
            fold(col_name).alias(col_name)
            for col_name in ("first_name", "middle_name", "last_name")
        ),
        birth_year().cast("string").alias("birth_year"),
        composite_key(fold("street_address"), fold("zip_code")).alias("address"),
        F.when(F.ltrim(phone, F.lit("0")) != "", phone).alias("phone"),
    )


def _name_key(first_name_col: str) -> Column:
    return composite_key("block", first_name_col)


def _match_first_names(people_df: DataFrame) -> DataFrame:
    """Return `name_a`, `name_b` and `edits` for first names in a block within edit distance 1, including self-pairs."""
    exact_df = people_df.select(
        _name_key("first_name"), _name_key("first_name"), F.lit(0)
    ).toDF("name_a", "name_b", "edits")
    fuzzy_df = one_edit_pairs(people_df, "block", "first_name").select(
        _name_key("text_a"), _name_key("text_b"), F.lit(1)
    )
    return exact_df.distinct().union(fuzzy_df)


def find_similar_pairs(roster: DataFrame) -> DataFrame:
    """Find id pairs with the same last name, birth year and address, and first names within edit distance 1.

    Names are matched before ids are joined back, so only matching id pairs are generated.
    """
    blocking_key = composite_key("last_name", "birth_year", "address").alias("block")
    people_df = materialize(
        normalize_identity_fields(roster).select(blocking_key, "first_name", "ncid")
    ).dropna()
    shared_blocks_df = (
        people_df.groupBy("block").count().filter(F.col("count") > 1).select("block")
    )
    candidates_df = materialize(
        salted_join(people_df, shared_blocks_df, "block", "left_semi").distinct()
    )

    matches_df = _match_first_names(candidates_df)
    for side in ("a", "b"):
        name_ids_df = candidates_df.select(
            _name_key("first_name").alias(f"name_{side}"),
            F.col("ncid").alias(f"ncid_{side}"),
        )
        matches_df = salted_join(
            name_ids_df, matches_df, f"name_{side}", hot_rows=_HOT_NAME_ROW_THRESHOLD
        )
    pairs_df = matches_df.filter(F.col("ncid_a") < F.col("ncid_b"))
    return pairs_df.groupBy("ncid_a", "ncid_b").agg(
        F.min("edits").alias("name_distance")
    )


def cluster_duplicate_ids(roster: DataFrame) -> DataFrame:
    """Cluster ids into connected components by matching on name, birth year and either address or phone."""
    identity_cols = ("first_name", "last_name", "birth_year")
    match_keys = F.array(
        *(
            composite_key(F.lit(contact_col), contact_col, *identity_cols)
            for contact_col in ("address", "phone")
        )
    )
    match_keys_df = normalize_identity_fields(roster).select(
        "ncid", F.explode(match_keys).alias("claim")
    )
    edges_df = link_to_anchors(match_keys_df, "ncid", "claim").select("ncid", "anchor")
    return with_component_sizes(connected_components(edges_df)).toDF(
        "ncid", "cluster_id", "cluster_size"
    )


def find_frequent_addresses(roster: DataFrame, min_share: float) -> DataFrame:
    """Find addresses with roughly `min_share` or more of all registrations, using a single-pass, fixed-size sketch."""
    return frequent_values(
        normalize_identity_fields(roster), "address", min_share
    ).select(
        F.substring_index("value", "\t", 1).alias("street_address"),
        F.substring_index("value", "\t", -1).alias("zip_code"),
        "estimated_rows",
        "total_rows",
    )
