"""Mix sources to target weights by Poisson resampling, using only native Spark expressions.

A source's sampling rate is its target text size divided by its actual size. Each document's copy count is
drawn from a Poisson distribution with that mean, by inverse transform sampling on a hash of the document.
There is no random state, so results are deterministic across task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.llm.expressions import let, running_totals
from tallymap.llm.groups import split_copy_ranges, explode_copy_ranges
from tallymap.llm.tables import wrap_with_document_key, null_to_empty
from tallymap.operators.lookups import MAX_BROADCAST_BYTES
from tallymap.session import materialize

_UNIFORM_BITS = 53
_RATE_ROW_BYTES = 128


def tempered_weights(exponent: float = 0.5) -> Column:
    """Weight sources by `size ** exponent`: 1 preserves the original proportions, and 0 weights them equally."""
    return F.pow("size", exponent)


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Weight sources by name, using the `None` key for the null source. Unlisted sources get zero weight."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    lookup = F.map_from_arrays(
        F.lit(list(named_weights)).cast("array<string>"),
        F.lit(list(named_weights.values())),
    )
    weight = F.when(F.isnull("source"), weights.get(None)).otherwise(
        F.try_element_at(lookup, F.col("source"))
    )
    return F.coalesce(weight, F.lit(0.0))


def compute_sampling_rates(
    docs: DataFrame, weight: Column, epochs: float = 1.0
) -> DataFrame:
    """Return the `size`, `target_share` and sampling `rate` of each `source`.

    A document's size is its character count plus one for the end marker. `weight` may reference `source` and `size`,
    and is normalized to sum to one over the sources present. The expected output size is `epochs` times the corpus.
    """
    sizes = docs.groupBy("source").agg(
        F.sum(F.length(null_to_empty("text")) + 1).alias("size")
    )
    sources = materialize(sizes.withColumn("weight", weight.cast("double")))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * float(epochs * (total_size or 0)) / F.col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def _poisson_distribution(mean: Column) -> dict[str, Column]:
    """Return a truncated Poisson CDF as its minimum count (`fewest`) and the `cumulative` probabilities from there.

    The range covers all but 1e-15 of the probability mass. Probabilities are computed from ratios of
    consecutive terms, since exp(-mean) underflows for large means.
    """
    min_count = F.greatest(F.floor(mean - 8 * F.sqrt(mean)), F.lit(0))
    max_count = F.ceil(mean + 8 * F.sqrt(mean) + 12)
    log_ratios = F.transform(
        F.sequence(min_count + 1, max_count), lambda count: F.log(mean / count)
    )
    masses = F.array_prepend(
        F.transform(
            running_totals(log_ratios, "double"), lambda log_mass: F.exp(log_mass)
        ),
        1.0,
    )
    cdf = let(
        running_totals(masses, "double"),
        lambda sums: F.transform(sums, lambda mass: mass / F.element_at(sums, -1)),
    )
    return {"fewest": min_count, "cumulative": cdf}


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document by a Poisson-distributed count with its source's `rate` as the mean, then shuffle.

    Returns the document as the struct `row`, its `rate`, a zero-based `copy` index, and the sort key `shuffle_key`.
    """
    distributions = rates.filter(F.col("rate") > 0).withColumns(
        _poisson_distribution(F.col("rate"))
    )
    distributions = distributions.select("source", "rate", "fewest", "cumulative")
    table_bytes, max_copies = distributions.agg(
        F.sum(
            F.octet_length(null_to_empty(F.col("source").cast("string")))
            + 8 * F.size("cumulative")
            + _RATE_ROW_BYTES
        ),
        F.max(F.col("fewest") + F.size("cumulative")),
    ).first()
    if (table_bytes or 0) <= MAX_BROADCAST_BYTES:
        distributions = F.broadcast(distributions)

    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "document"), 64 - _UNIFORM_BITS)
        / 2.0**_UNIFORM_BITS
    )
    copies = F.col("fewest") + F.size(
        F.filter("cumulative", lambda probability: probability <= uniform)
    )
    with_rates = wrap_with_document_key(docs).join(
        distributions, F.col("row.source").eqNullSafe(F.col("source"))
    )
    with_counts = with_rates.select("document", "row", "rate", copies.alias("copies"))
    resampled = explode_copy_ranges(
        split_copy_ranges(with_counts, max_copies or 0)
    ).select(
        "row",
        "rate",
        "copy",
        F.xxhash64(F.lit(seed), "document", "copy").alias("shuffle_key"),
        F.spark_partition_id().alias("origin"),
    )
    # Duplicate input rows share a shuffle key; adding the partition id lets the sort split a skewed key.
    return resampled.orderBy("shuffle_key", "origin").drop("origin")


def mix_sources(
    docs: DataFrame, weight: Column, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Resample a table with `doc_id`, `text` and `source` so each source's share of the text matches its weight.

    Returns the same schema as `resample_documents`; select `row.*` to get all input columns, regardless of name.
    Shares hold in expectation, and a document may be sampled zero times. Null is treated as a separate source,
    null text counts as empty, and rows with the same id and text get the same draw. The result is empty if the
    input is empty or the total weight is zero.
    """
    return resample_documents(docs, compute_sampling_rates(docs, weight, epochs), seed)
