"""Project a county's turnout by group before its own records for the latest election are available."""

import logging
from functools import partial, reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.rates import clamp, or_zero, sum_counts, turnout_rate
from tallymap.plans.buckets import county_buckets
from tallymap.schemas import BUCKET_KEY, CODES, COUNTY_KEY
from tallymap.session import materialize, run_concurrently

log = logging.getLogger(__name__)

COUNTY_FOLDS = 4

_RIDGE_PENALTY = 0.01
_NEUTRAL_RATE = 0.5

# Historical rates are smoothed by adding this many pseudo-observations at the expected rate.
_SMOOTHING_PSEUDOCOUNT = 4

_NUMERIC_FEATURES = ("group_record", "county_record", "bucket_record", "smallness")


def _with_history_features(df: DataFrame, latest_date: str | None) -> DataFrame:
    """Add turnout features from earlier elections at the statewide group, county and county-group levels."""
    weight = F.when(F.col("election_date") < latest_date, F.col("registered_count"))

    def smoothed_residual(expected: Column | float, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols)
        residual_sum = F.sum(weight * (F.col("actual_rate") - expected)).over(window)
        return or_zero(
            residual_sum / (F.sum(weight).over(window) + _SMOOTHING_PSEUDOCOUNT)
        )

    df = df.withColumn(
        "group_record", _NEUTRAL_RATE + smoothed_residual(_NEUTRAL_RATE, *CODES)
    )
    df = df.withColumn(
        "county_record", smoothed_residual(F.col("group_record"), "county_desc")
    )
    return df.withColumn(
        "bucket_record", smoothed_residual(F.col("group_record"), "county_desc", *CODES)
    )


def _with_features(rows: DataFrame) -> DataFrame:
    name_cols, index_cols, vector_cols = (
        [f"{code}_{suffix}" for code in CODES] for suffix in ("name", "index", "vector")
    )
    # Quote the values so that null gets its own category and cannot collide with any string.
    categories = {
        name: F.coalesce(F.quote(code), F.lit("null"))
        for name, code in zip(name_cols, CODES, strict=True)
    }
    rows = rows.withColumns({**categories, "smallness": 1 / F.col("registered_count")})
    stages = [
        StringIndexer(
            inputCols=name_cols,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(
            inputCols=[*vector_cols, *_NUMERIC_FEATURES], outputCol="features"
        ),
    ]
    return Pipeline(stages=stages).fit(rows).transform(rows)


def _predict_fold(rows: DataFrame, fold: int) -> DataFrame:
    regression = LinearRegression(
        labelCol="actual_rate", weightCol="registered_count", regParam=_RIDGE_PENALTY
    )
    return regression.fit(rows.filter(F.col("fold") != fold)).transform(
        rows.filter(F.col("fold") == fold)
    )


def project_turnout(buckets: DataFrame) -> DataFrame:
    """Return the actual and predicted rate for every populated bucket in the latest election.

    Counties are assigned to folds round-robin by name; each fold is predicted by a ridge regression fit on the rest.
    Features include a county's own history, but its votes in the latest election never leak into its predictions.
    With fewer than two counties there is no training data, so this logs a warning and predicts from history alone.
    """
    counts = materialize(
        county_buckets(buckets).groupBy(*BUCKET_KEY).agg(*sum_counts())
    )
    latest_date = counts.agg(F.max("election_date")).first()[0]
    rates = counts.filter(F.col("registered_count") > 0).withColumn(
        "actual_rate", clamp(turnout_rate())
    )
    latest_buckets = _with_history_features(rates, latest_date).filter(
        F.col("election_date") == latest_date
    )
    fold = (
        F.row_number().over(Window.partitionBy("election_date").orderBy("county_desc"))
        % COUNTY_FOLDS
    )
    counties = (
        rates.filter(F.col("election_date") == latest_date)
        .select(*COUNTY_KEY)
        .distinct()
    )
    latest_buckets = materialize(
        latest_buckets.join(counties.withColumn("fold", fold), list(COUNTY_KEY))
    )

    folds = [fold for (fold,) in latest_buckets.select("fold").distinct().collect()]
    if len(folds) > 1:
        features = _with_features(latest_buckets)
        fold_predictions = run_concurrently(
            buckets.sparkSession,
            *(partial(_predict_fold, features, fold) for fold in folds),
        )
        predictions = reduce(DataFrame.unionByName, fold_predictions)
    else:
        log.warning(
            "Fewer than two counties have buckets, so nothing is learned; projecting from the past alone."
        )
        predictions = latest_buckets.withColumn(
            "prediction", F.col("group_record") + F.col("bucket_record")
        )
    predicted_rate = clamp(F.col("prediction")).alias("predicted_rate")
    return predictions.select(
        *BUCKET_KEY, "registered_count", "actual_rate", predicted_rate
    )


def projection_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the registrant-weighted mean squared error of the model and the best constant baseline."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("registered_count") * value) / F.sum("registered_count")

    actual = F.col("actual_rate")
    return predictions.agg(
        weighted_mean((actual - F.col("predicted_rate")) ** 2).alias("model_error"),
        (weighted_mean(actual**2) - weighted_mean(actual) ** 2).alias("constant_error"),
    )
