"""Predict each registrant's probability of voting in the latest election from earlier elections.

The model is trained on earlier elections using point-in-time features, then applied to the latest
election. Votes in the latest election are held out and used only for evaluation.
"""

import logging

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.functions.arrays import literal_array
from tallymap.functions.bitsets import to_bit_string, has_bit, member_count
from tallymap.functions.dates import try_label_to_iso
from tallymap.functions.demographics import age_in_year, plausible_age
from tallymap.functions.rates import or_zero
from tallymap.operators.joins import sort_merge_join
from tallymap.operators.sampling import deterministic_uniform
from tallymap.plans.elections import Calendar
from tallymap.plans.voters import (
    birth_year,
    filter_valid_ids,
    build_participation_bitsets,
)
from tallymap.session import literal_table, materialize
from tallymap.sources.store import Store

log = logging.getLogger(__name__)

EXAMPLES_PER_PERSON = 8
SCORE_DECIMALS = 6

_MAX_ITERATIONS = 50
_RIDGE_PENALTY = 1e-4
_RECENT_ELECTION_COUNT = 3
_AGE_CENTER = 50
_RAW_FEATURES = (
    "elections_held",
    "earlier_votes",
    "chances",
    "recent_votes",
    "registered",
    "active",
    "age",
)


def build_registrant_records(
    history: DataFrame, roster: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build one row of attributes and votes per roster ID. Unparseable registration dates predate all elections."""
    registrations = filter_valid_ids(roster).withColumn(
        "registered_on", F.coalesce(try_label_to_iso("registr_dt"), F.lit(""))
    )
    registrants = registrations.groupBy("ncid").agg(
        F.min(calendar.first_position_from("registered_on")).alias("eligible_from"),
        F.bool_or(F.col("status_cd").eqNullSafe("A")).alias("active"),
        F.max(birth_year()).alias("birth_year"),
    )
    return sort_merge_join(
        registrants, build_participation_bitsets(history, calendar), "ncid", "left"
    )


def _compute_point_in_time_features(
    registrants: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute `_RAW_FEATURES` as of just before the election at position `target`, plus the `voted` label."""
    target = F.col("target")
    past_votes = F.col("past")
    age = plausible_age(age_in_year(calendar.year_at(target), F.col("birth_year")))
    return registrants.withColumn(
        "past", F.left(to_bit_string("voted_in", len(calendar)), target)
    ).select(
        "ncid",
        target.alias("elections_held"),
        member_count(past_votes).alias("earlier_votes"),
        F.greatest(target - F.col("eligible_from"), member_count(past_votes)).alias(
            "chances"
        ),
        member_count(F.right(past_votes, F.lit(_RECENT_ELECTION_COUNT))).alias(
            "recent_votes"
        ),
        (F.col("eligible_from") <= target).cast("int").alias("registered"),
        F.col("active").cast("int").alias("active"),
        F.coalesce(age, F.lit(_AGE_CENTER)).alias("age"),
        has_bit("voted_in", "target").alias("voted"),
    )


def _with_features(raw_features: DataFrame, appeal: Column) -> DataFrame:
    """Add the `features` vector and an `offset`: the registrant's past log-odds plus the election effect `appeal`."""
    votes = F.col("earlier_votes")
    age = (F.col("age") - _AGE_CENTER) / _AGE_CENTER
    past_log_odds = F.log((votes + 1) / (F.col("chances") - votes + 1))
    overall_vote_rate = or_zero(F.try_divide(votes, "elections_held"))
    features = F.array(
        past_log_odds,
        overall_vote_rate,
        "recent_votes",
        "registered",
        "active",
        age,
        age * age,
    )
    return raw_features.withColumns(
        {"offset": past_log_odds + appeal, "features": array_to_vector(features)}
    )


def _compute_participation_rates(
    registrants: DataFrame, past_elections: Calendar
) -> np.ndarray:
    """Compute each election's participation rate, smoothed with a pseudocount of 0.5 to avoid 0 and 1."""
    pattern_counts = (
        registrants.groupBy("voted_in")
        .count()
        .withColumn("position", past_elections.each_position())
    )
    rate = (
        or_zero(F.sum(F.when(has_bit("voted_in", "position"), F.col("count")))) + 0.5
    ) / (F.sum("count") + 1)
    return np.array(
        [
            value
            for _, value in sorted(
                pattern_counts.groupBy("position").agg(rate).collect()
            )
        ]
    )


def _sample_target_elections(
    registrants: DataFrame, probabilities: np.ndarray, num_draws: int
) -> DataFrame:
    """Draw `num_draws` `target` elections per registrant by systematic sampling with a hash-based offset."""
    quantile = (F.col("draw") + deterministic_uniform("ncid", seed=0)) / num_draws
    cdf_bounds = literal_array(np.cumsum(probabilities)[:-1].tolist(), "double")
    draws = registrants.withColumn(
        "draw",
        F.explode(literal_array(range(num_draws if len(probabilities) else 0), "int")),
    )
    return draws.withColumn(
        "target", F.size(F.filter(cdf_bounds, lambda bound: bound <= quantile))
    )


def train_model(
    store: Store,
    registrants: DataFrame,
    calendar: Calendar,
    examples_per_person: int = EXAMPLES_PER_PERSON,
) -> None:
    """Fit a logistic regression on all but the latest election and store it as `propensity_model`.

    Each registrant contributes `examples_per_person` examples, sampled from earlier elections in proportion
    to their vote counts. Each election has its own offset, so a local election or a mistyped date does not
    bias propensities downwards. The latest election is then scored assuming an average election effect.
    """
    rates = _compute_participation_rates(registrants, calendar[:-1])
    probabilities = rates / rates.sum()
    log_odds = np.log(rates / (1 - rates))
    election_effect = or_zero(
        F.get(
            literal_array((log_odds - probabilities @ log_odds).tolist(), "double"),
            "elections_held",
        )
    )

    examples = _compute_point_in_time_features(
        _sample_target_elections(registrants, probabilities, examples_per_person),
        calendar,
    )
    # Aggregate identical examples into one weighted row so the training set does not grow with the roster.
    weighted_examples = examples.groupBy(
        *_RAW_FEATURES, F.col("voted").cast("double").alias("label")
    ).agg(F.count("*").alias("weight"))
    # One pseudo-observation per class keeps the fit defined when the history has only one class or is empty.
    pseudo_observations = literal_table(
        store.spark, [(0.0, 1), (1.0, 1)], "label double, weight bigint"
    )
    training = (
        weighted_examples.unionByName(pseudo_observations, allowMissingColumns=True)
        .fillna({"age": _AGE_CENTER})
        .fillna(0)
    )

    regression = GeneralizedLinearRegression(
        family="binomial",
        offsetCol="offset",
        weightCol="weight",
        regParam=_RIDGE_PENALTY,
        tol=1e-4,
    )
    model = regression.setMaxIter(_MAX_ITERATIONS).fit(
        materialize(_with_features(training, election_effect))
    )
    if model.summary.numIterations >= _MAX_ITERATIONS:
        log.warning(
            "The propensity model has not converged after %d iterations.",
            _MAX_ITERATIONS,
        )
    with store.output("propensity_model").publishing() as version:
        model.save(version.folder)


def score_registrants(
    store: Store, registrants: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return each registrant's `propensity` for the latest election from the stored model, with the actual outcome."""
    model = GeneralizedLinearRegressionModel.load(
        store.output("propensity_model").require().folder
    )
    raw_features = _compute_point_in_time_features(
        registrants.withColumn("target", F.lit(max(len(calendar) - 1, 0))), calendar
    )
    propensity = F.bround("prediction", SCORE_DECIMALS)
    scored = model.transform(_with_features(raw_features, appeal=F.lit(0.0)))
    return scored.select(
        "ncid", "earlier_votes", "voted", propensity.alias("propensity")
    )


def area_under_curve(scores: DataFrame, score_col: str = "propensity") -> float:
    """Compute ROC AUC, the probability that a random voter scores higher than a random non-voter."""
    predictions = scores.selectExpr(
        f"double({score_col}) AS rawPrediction", "double(voted) AS label"
    )
    return BinaryClassificationEvaluator(numBins=0).evaluate(predictions)
