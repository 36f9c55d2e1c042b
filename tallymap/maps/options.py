"""Options for the map's election and demographic filters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.demographics import ALL, code_label
from tallymap.functions.text import trim_to_null
from tallymap.schemas import CODES, SLICE_KEY

# Shown in the election filter before any data has been built.
PLACEHOLDER_ELECTION = "2025-11-04"


def code_choices(buckets: DataFrame) -> DataFrame:
    """List labelled filter options per election and dimension: `All` at position 0, then the distinct values."""
    values = (
        buckets.select(*SLICE_KEY)
        .distinct()
        .unpivot("election_date", list(CODES), "dimension", "code")
    )

    # Null represents the `All` option, which is added to every list and sorts first.
    option = F.explode(F.array(F.lit(None), trim_to_null("code")))
    options = values.select(
        "election_date", "dimension", option.alias("entry")
    ).distinct()
    option_window = Window.partitionBy("election_date", "dimension").orderBy(
        F.asc_nulls_first("entry")
    )
    value = F.coalesce("entry", F.lit(ALL))
    return options.select(
        "election_date",
        "dimension",
        (F.row_number().over(option_window) - 1).alias("position"),
        value.alias("option_value"),
        code_label(F.col("dimension"), value).alias("option_label"),
    )


def election_choices(
    buckets: DataFrame, requested_date: str | None = None
) -> DataFrame:
    """List elections with data, latest first, marking `requested_date` as `selected` if present, else the latest."""
    available_dates = F.sort_array(F.collect_list("election_date"), asc=False)
    dates = F.when(F.size(available_dates) > 0, available_dates).otherwise(
        F.lit([PLACEHOLDER_ELECTION])
    )
    options = buckets.select("election_date").distinct().agg(dates.alias("dates"))
    requested_col = F.lit(requested_date).cast("string")
    selected_date = F.when(
        F.array_contains("dates", requested_col), requested_col
    ).otherwise(F.get("dates", 0))
    return options.select(
        "dates", F.posexplode("dates").alias("place", "election_date")
    ).select(
        "election_date",
        (F.col("place") + 1).alias("position"),
        (F.col("election_date") == selected_date).alias("selected"),
    )
