"""Unsupervised probabilistic record linkage (Fellegi and Sunter, 1969) without blocking rules or pair enumeration.

A mixture model fitted to the roster's agreement patterns classifies pairs as same person, housemates or strangers.
Records are then linked on every key whose match probability meets the threshold. Term frequency adjustments give
common values less weight than rare ones, and missing fields carry no weight.
"""

import logging
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.identity import agreement
from tallymap.identity.agreement import (
    NULL_MASKS,
    COMPARISON_LEVELS,
    AGREEMENT_PATTERNS,
    get_pattern_index,
)
from tallymap.operators.components import connected_components, with_component_sizes
from tallymap.operators.joins import sort_merge_join
from tallymap.operators.skew import salted_join
from tallymap.session import literal_table, materialize
from tallymap.sources.store import Store

log = logging.getLogger(__name__)

# Fields on which housemates agree only by chance.
_PERSONAL_FIELDS = ("first_name", "middle_name", "birth_year")

# Beyond-chance agreement rates per pair class, for each level above 0. Only used to seed the fit.
_INITIAL_AGREEMENT_RATES = {
    "person": {
        "first_name": [0.1, 0.8],
        "middle_name": [0.7],
        "last_name": [0.9],
        "birth_year": [0.95],
        "address": [0.5],
        "phone": [0.4],
    },
    "housemates": {"last_name": [0.7], "address": [0.99], "phone": [0.2]},
    "strangers": {},
}
_INITIAL_DUPLICATE_SHARE = 0.01
_MAX_ITERATIONS = 5000
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LinkageModel:
    """Pair counts and posterior class probabilities (person, housemates, strangers) by null mask and pattern."""

    record_count: int
    pairs: np.ndarray
    chances: np.ndarray
    converged: bool

    def usual_namesakes(self, field: str) -> float:
        """Estimate the average number of other records that share a record's value for `field`."""
        field_index = list(COMPARISON_LEVELS).index(field)
        non_null_pairs = self.pairs[~NULL_MASKS[:, field_index]]
        matching_pairs = non_null_pairs[
            :, AGREEMENT_PATTERNS[:, field_index] == COMPARISON_LEVELS[field] - 1
        ]
        return (
            2
            * float(matching_pairs.sum() + 1)
            / math.sqrt(2 * non_null_pairs.sum() + 1)
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per pattern and compatible null mask (`gaps`), with each field's level in `levels`."""
        rows = (
            (
                null_mask,
                pattern,
                AGREEMENT_PATTERNS[pattern],
                self.pairs[null_mask, pattern],
                *self.chances[:, null_mask, pattern],
            )
            for null_mask, pattern in np.argwhere(
                NULL_MASKS @ AGREEMENT_PATTERNS.T == 0
            ).tolist()
        )
        class_cols_ddl = ", ".join(
            f"{pair_class} double" for pair_class in _INITIAL_AGREEMENT_RATES
        )
        schema = (
            f"gaps int, pattern int, levels array<int>, pairs double, {class_cols_ddl}"
        )
        return literal_table(spark, rows, schema).withColumn(
            "converged", F.lit(self.converged)
        )


def _get_initial_rates(field: str, baseline_rates: np.ndarray) -> np.ndarray:
    """Return the initial distribution over a field's comparison levels for each pair class."""
    zero_rates = [0.0] * (COMPARISON_LEVELS[field] - 1)
    excess_rates = np.array(
        [
            [0.0, *class_rates.get(field, zero_rates)]
            for class_rates in _INITIAL_AGREEMENT_RATES.values()
        ]
    )
    return excess_rates + (1 - excess_rates.sum(axis=1, keepdims=True)) * baseline_rates


def fit_mixture(pair_counts: np.ndarray, record_count: int) -> LinkageModel:
    """Fit the pattern counts by expectation-maximization, assuming fields are independent within each pair class."""
    null_masks, patterns = np.nonzero(NULL_MASKS @ AGREEMENT_PATTERNS.T == 0)
    counts = pair_counts[null_masks, patterns]
    null_flags = NULL_MASKS[null_masks].T
    level_indicators = [
        np.eye(num_levels)[AGREEMENT_PATTERNS[patterns, field_index]]
        * ~null_flags[field_index, :, None]
        for field_index, num_levels in enumerate(COMPARISON_LEVELS.values())
    ]
    level_counts = [counts @ indicator + 1 for indicator in level_indicators]
    initial_rates = [
        _get_initial_rates(field, observed / observed.sum())
        for field, observed in zip(COMPARISON_LEVELS, level_counts, strict=True)
    ]

    class_sizes = (
        np.array([_INITIAL_DUPLICATE_SHARE * record_count, record_count, counts.sum()])
        + 1
    )
    rates = initial_rates
    posteriors = np.zeros((len(class_sizes), *pair_counts.shape))
    for _ in range(_MAX_ITERATIONS):
        field_terms = zip(rates, level_indicators, null_flags, strict=True)
        joint = class_sizes[:, None] * math.prod(
            rate @ indicator.T + is_null for rate, indicator, is_null in field_terms
        )
        updated = joint / joint.sum(axis=0)
        max_delta, posteriors[:, null_masks, patterns] = (
            np.abs(updated - posteriors[:, null_masks, patterns]).max(),
            updated,
        )
        if max_delta < _TOLERANCE:
            return LinkageModel(record_count, pair_counts, posteriors, converged=True)
        # Smooth with a pseudocount of one pair per class to keep every rate above zero.
        expected_counts = updated * counts
        smoothed_counts = [
            expected_counts @ indicator + prior
            for indicator, prior in zip(level_indicators, initial_rates, strict=True)
        ]
        class_sizes = expected_counts.sum(axis=1) + 1
        rates = [
            field_counts / field_counts.sum(axis=1, keepdims=True)
            for field_counts in smoothed_counts
        ]
    log.warning(
        "The linkage model has not converged after %d iterations.", _MAX_ITERATIONS
    )
    return LinkageModel(record_count, pair_counts, posteriors, converged=False)


def _agreement_level(field: str) -> Column:
    return F.get("levels", list(COMPARISON_LEVELS).index(field))


def _match_probability(
    model: LinkageModel, get_term_frequency: Callable[[str], Column]
) -> Column:
    """Return the match probability for a model table row, adjusted for the term frequency of each exact match."""

    def compute_tf_adjustment(fields: Iterable[str]) -> Column:
        return math.prod(
            F.when(
                _agreement_level(field) == COMPARISON_LEVELS[field] - 1,
                get_term_frequency(field) / model.usual_namesakes(field),
            ).otherwise(1.0)
            for field in fields
        )

    non_match_weight = F.col("housemates") * compute_tf_adjustment(
        _PERSONAL_FIELDS
    ) + F.col("strangers") * compute_tf_adjustment(COMPARISON_LEVELS)
    return F.col("person") / (F.col("person") + non_match_weight)


def compute_term_frequencies(keys_df: DataFrame, holders: DataFrame) -> DataFrame:
    """Count the other records with the same value for each `record` and field; null if there are none."""
    field_patterns = {
        field: get_pattern_index(field, num_levels - 1)
        for field, num_levels in COMPARISON_LEVELS.items()
    }
    is_single_field_key = F.isnotnull("key") & F.col("pattern").isin(
        list(field_patterns.values())
    )
    other_count = F.aggregate(
        "holders.records", F.lit(-1).cast("bigint"), lambda acc, records: acc + records
    )
    frequencies_df = salted_join(
        keys_df.filter(is_single_field_key),
        holders.filter(is_single_field_key).select("key", other_count.alias("others")),
        "key",
    )
    return frequencies_df.groupBy("record").agg(
        *(
            F.max(F.when(F.col("pattern") == pattern, F.col("others"))).alias(field)
            for field, pattern in field_patterns.items()
        )
    )


def _with_term_frequencies(records: DataFrame, frequencies_df: DataFrame) -> DataFrame:
    """Join term frequencies onto the records and null out exact-match hashes that no other record shares."""
    hash_col_to_field = {
        f"{field}_{num_levels - 1}": field
        for field, num_levels in COMPARISON_LEVELS.items()
    }
    shared_hashes = {
        hash_col: F.when(F.isnotnull(field), F.col(hash_col))
        for hash_col, field in hash_col_to_field.items()
    }
    return (
        sort_merge_join(records, frequencies_df, "record", "left")
        .withColumns(shared_hashes)
        .drop("record")
    )


def _build_links(
    records: DataFrame, model: LinkageModel, min_probability: float
) -> DataFrame:
    """Link each id to one `anchor` per shared key and null mask, keeping links that meet `min_probability`."""
    eligible_df = model.table(records.sparkSession).filter(
        _match_probability(model, lambda _: F.lit(1)) >= min_probability
    )
    eligible_patterns = {row.pattern for row in eligible_df.select("pattern").collect()}
    anchors_df = agreement.find_key_anchors(
        agreement.find_shared_keys(records), eligible_patterns, list(COMPARISON_LEVELS)
    )

    # Safe to broadcast: the model table's size depends only on the comparison fields, so it is always small.
    candidates_df = anchors_df.dropna(how="all", subset=list(COMPARISON_LEVELS)).join(
        F.broadcast(eligible_df), ["gaps", "pattern"]
    )
    scored_df = candidates_df.select(
        "ncid",
        "anchor",
        "levels",
        _match_probability(model, F.col).alias("match_probability"),
    )
    return scored_df.filter(F.col("match_probability") >= min_probability)


def _people(links: DataFrame) -> DataFrame:
    agreeing_fields = F.concat_ws(
        ",",
        *(F.when(_agreement_level(field) > 0, field) for field in COMPARISON_LEVELS),
    ).alias("agreeing_fields")
    best_match_df = links.groupBy("ncid").agg(
        F.max(F.struct("match_probability", agreeing_fields)).alias("evidence")
    )
    components_df = connected_components(links.select("ncid", "anchor"))
    people_df = with_component_sizes(components_df).toDF(
        "ncid", "person_id", "id_count"
    )
    return sort_merge_join(people_df, best_match_df, "ncid").select(
        *people_df.columns, "evidence.*"
    )


def link_records(store: Store, roster: DataFrame, min_probability: float) -> DataFrame:
    """Return the ids that resolve to the same person, and write the fitted model to `linkage_model`.

    `person_id` is the smallest of a person's `id_count` ids. `match_probability` and `agreeing_fields`
    describe each id's highest-scoring link.
    """
    records_df = materialize(agreement.hash_records(roster))
    keys_df = agreement.find_shared_keys(records_df)
    key_counts_df = agreement.count_records_per_key(keys_df)
    model = fit_mixture(agreement.count_patterns(key_counts_df), records_df.count())
    store.table("linkage_model").replace(model.table(store.spark).coalesce(1))
    expected_matches = (model.chances[0] * model.pairs).sum()
    log.info(
        "About %.0f pairs among %d records are one person.",
        expected_matches,
        model.record_count,
    )
    enriched_df = materialize(
        _with_term_frequencies(
            records_df, compute_term_frequencies(keys_df, key_counts_df)
        )
    )
    return _people(materialize(_build_links(enriched_df, model, min_probability)))
