"""Cluster precincts by party and age composition so that turnout can be compared among similar precincts."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.demographics import ADULT_AGE_GROUPS
from tallymap.functions.rates import or_zero
from tallymap.session import materialize
from tallymap.sources.store import Store

log = logging.getLogger(__name__)

_PRECINCT_KEY = ("county_desc", "precinct_abbrv")

# Maps each share column in a profile to the code column and value that it counts.
PROFILE_SHARES = {
    **{
        f"{party.lower()}_share": ("party_cd", party) for party in ("DEM", "REP", "UNA")
    },
    **{
        f"from_{min_age}_share": ("age_group", group)
        for group, min_age in ADULT_AGE_GROUPS.items()
    },
}

# K-means can produce an empty cluster; restarting with a new seed almost always fixes it.
_KMEANS_RESTARTS = 5
_MAX_ITERATIONS = 100


def build_precinct_profiles(stats: DataFrame, min_registered: int) -> DataFrame:
    """Aggregate one election's registration counts into a total and party and age shares per precinct."""
    count = F.col("registered_count")
    shares = (
        (or_zero(F.sum(F.when(F.col(code) == value, count))) / F.sum(count)).alias(
            share
        )
        for share, (code, value) in PROFILE_SHARES.items()
    )
    by_precinct = (
        stats.filter(count > 0)
        .dropna(subset=list(_PRECINCT_KEY))
        .groupBy(*_PRECINCT_KEY)
    )
    return by_precinct.agg(F.sum(count).alias("registered_count"), *shares).filter(
        count >= min_registered
    )


def _assign_segments(profiles: DataFrame, segments: int) -> DataFrame:
    num_clusters = profiles.select(*PROFILE_SHARES).distinct().limit(segments).count()
    if num_clusters < 2:
        return profiles.withColumn("segment", F.lit(0))
    features = profiles.withColumn(
        "features", array_to_vector(F.array(*PROFILE_SHARES))
    )
    for seed in range(_KMEANS_RESTARTS):
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, predictionCol="segment"
        ).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    else:
        log.warning(
            "All %d starts of the clustering left a segment empty.", _KMEANS_RESTARTS
        )
    if model.summary.numIter >= _MAX_ITERATIONS:
        log.warning(
            "The segments have not converged after %d iterations.", _MAX_ITERATIONS
        )
    return model.transform(features).drop("features")


def segment_precincts(store: Store, profiles: DataFrame, segments: int) -> DataFrame:
    """Return each precinct's k-means `segment` and `distance` to its centroid; store centroids as `segment_centres`."""
    clustered = _assign_segments(materialize(profiles), segments)
    means = (F.avg(share).alias(f"mean_{share}") for share in PROFILE_SHARES)
    centroids = clustered.groupBy("segment").agg(
        F.count("*").alias("precincts"), *means
    )
    with_centroids = clustered.join(
        store.table("segment_centres").replace(centroids), "segment"
    )
    distance = F.sqrt(
        sum((F.col(share) - F.col(f"mean_{share}")) ** 2 for share in PROFILE_SHARES)
    )
    return with_centroids.select(
        *_PRECINCT_KEY, "registered_count", "segment", distance.alias("distance")
    )
