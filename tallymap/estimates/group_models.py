"""Binomial models of bucket turnout: odds ratios per code and smoothed rates for small groups."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.rates import clamp, sigmoid, sum_counts
from tallymap.operators.logistic import logistic_coefficients, logistic_log_odds
from tallymap.plans.buckets import county_buckets
from tallymap.schemas import BUCKET_KEY, CODES, COUNTS, COUNTY_KEY, SLICE_KEY
from tallymap.session import materialize

# Partial pooling levels, coarsest first. Each pairs the grouping columns with the prior standard deviation
# of that level's effect, in log-odds.
_POOLING_LEVELS = (
    (("county_desc",), 0.3),
    (COUNTY_KEY, 0.15),
    (("county_desc", *CODES), 0.5),
)

# Bounds on the within-bucket correlation (overdispersion) that the model does not explain.
_CORRELATION_RANGE = (0.005, 0.5)


def _to_binomial_trials(buckets: DataFrame) -> DataFrame:
    populated = buckets.filter(F.col("registered_count") > 0)
    return populated.withColumns(
        {"trials": F.col("registered_count"), "successes": F.least(*COUNTS)}
    )


def estimate_odds_ratios(buckets: DataFrame) -> DataFrame:
    """Estimate the odds ratio of voting for each code value per election, controlling for the other codes."""
    return logistic_coefficients(
        _to_binomial_trials(buckets), "election_date", CODES
    ).select(
        "election_date",
        F.col("factor").alias("dimension"),
        F.col("value").alias("group_value"),
        F.col("trials").alias("registered_count"),
        F.exp("coefficient").alias("odds_ratio"),
    )


def _residual_and_variance() -> tuple[Column, Column]:
    probability = sigmoid(F.col("log_odds"))
    return F.col("successes") - F.col("trials") * probability, F.col(
        "trials"
    ) * probability * (1 - probability)


def _with_prior_log_odds(df: DataFrame) -> DataFrame:
    """Add `log_odds` from the election's statewide model, adjusted by leave-one-out residuals per pooling level."""
    join_key = F.struct(*SLICE_KEY).alias("group")
    statewide = logistic_log_odds(df, "election_date", CODES).select(
        join_key, "log_odds"
    )
    df = df.select("*", join_key).join(statewide, "group").drop("group")
    for keys, prior_std in _POOLING_LEVELS:
        residual, variance = (
            F.sum(term).over(Window.partitionBy(*keys)) - term
            for term in _residual_and_variance()
        )
        df = df.withColumn(
            "log_odds",
            F.col("log_odds") + clamp(residual / (variance + prior_std**-2), -2.0, 2.0),
        )
    return df


def _estimate_prior_strengths(df: DataFrame) -> DataFrame:
    """Estimate the prior's effective sample size per election from the overdispersion across buckets."""
    residual, variance = _residual_and_variance()
    excess_variance = F.sum(F.when(F.col("trials") > 1, residual * residual - variance))
    min_corr, max_corr = _CORRELATION_RANGE
    correlation = clamp(
        F.try_divide(excess_variance, F.sum((F.col("trials") - 1) * variance)),
        min_corr,
        max_corr,
    )
    return df.groupBy("election_date").agg(
        (1 / F.coalesce(correlation, F.lit(max_corr)) - 1).alias("prior_strength")
    )


def estimate_smoothed_turnout(buckets: DataFrame, confidence: float) -> DataFrame:
    """Estimate empirical Bayes turnout for every populated bucket, with an interval at the given confidence level.

    `prior_rate` is derived from other counties, groups and elections. A beta-binomial model shrinks
    `observed_rate` towards it to give `estimated_rate`, with more shrinkage for smaller buckets.
    """
    counts = county_buckets(buckets).groupBy(*BUCKET_KEY).agg(*sum_counts())
    with_priors = materialize(
        _with_prior_log_odds(materialize(_to_binomial_trials(counts)))
    )

    prior_rate = sigmoid(F.col("log_odds"))
    effective_n = F.col("prior_strength") + F.col("trials")
    rate = (F.col("prior_strength") * prior_rate + F.col("successes")) / effective_n

    # The Wilson score interval approximates the beta quantiles and stays within [0, 1].
    z2_over_n = NormalDist().inv_cdf((1 + confidence) / 2) ** 2 / effective_n
    centre = rate + z2_over_n / 2
    half_width = F.sqrt(z2_over_n * rate * (1 - rate) + z2_over_n * z2_over_n / 4)

    # Broadcast the prior strengths, which have only one row per election.
    return with_priors.join(
        F.broadcast(_estimate_prior_strengths(with_priors)), "election_date"
    ).select(
        *BUCKET_KEY,
        *COUNTS,
        (F.col("successes") / F.col("trials")).alias("observed_rate"),
        prior_rate.alias("prior_rate"),
        rate.alias("estimated_rate"),
        ((centre - half_width) / (1 + z2_over_n)).alias("rate_low"),
        ((centre + half_width) / (1 + z2_over_n)).alias("rate_high"),
    )
