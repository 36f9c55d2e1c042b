"""Profile a tab-delimited file before the main query parses and shuffles it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.operators.skew import top_hot_keys, hot_key_sample_fraction
from tallymap.session import materialize, run_concurrently
from tallymap.sources.delimited import skip_reason
from tallymap.sources.tables import clean_fields


@dataclass(frozen=True)
class LineStats:
    """Counts of lines a permissive reader skips by reason, hot ids, and line counts per value of the grouped fields."""

    skipped: dict[str, int]
    hot_ids: list[str]
    counts: DataFrame


def collect_line_stats(
    lines: DataFrame, layout: Sequence[str], group_fields: Sequence[str] = ()
) -> LineStats:
    """Compute line counts using map-side aggregation. The id is extracted from only a sample of the lines.

    Also accepts parsed lines, as returned by `parse_tolerantly` with `keep_skipped`.
    """
    is_parsed = "line" not in lines.columns

    def get_field(name: str, condition: Column) -> Column:
        value = (
            F.col(name)
            if is_parsed
            else F.get(
                F.split("line", "\t", layout.index(name) + 2), layout.index(name)
            )
        )
        return F.when(F.isnull("reason") & condition, value).alias(name)

    with_reason = (
        lines.select("reason", "ncid", *group_fields)
        if is_parsed
        else lines.withColumn("reason", skip_reason())
    )
    with_sample_flag = with_reason.withColumn(
        "is_sampled", F.rand(0) < hot_key_sample_fraction()
    )
    keys = (
        "reason",
        get_field("ncid", F.col("is_sampled")),
        *(get_field(name, F.lit(True)) for name in group_fields),
    )
    counts = materialize(
        with_sample_flag.groupBy(*keys).agg(F.count("*").alias("lines"))
    )
    id_counts = (
        clean_fields(counts)
        .dropna(subset="ncid")
        .groupBy("ncid")
        .agg(F.sum("lines").alias("sampled"))
    )
    skip_counts, hot_keys = run_concurrently(
        lines.sparkSession,
        counts.dropna(subset="reason").groupBy("reason").sum("lines").collect,
        top_hot_keys(id_counts).collect,
    )
    return LineStats(
        dict(skip_counts),
        [row.ncid for row in hot_keys],
        counts.select(*group_fields, "lines"),
    )
