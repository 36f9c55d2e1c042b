"""Raking (iterative proportional fitting) of the current roster to each election's published totals."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.demographics import age_group, age_in_year
from tallymap.operators.reshape import sum_by_key
from tallymap.plans.buckets import registration_counts
from tallymap.plans.elections import Calendar
from tallymap.plans.voters import birth_year, filter_valid_ids
from tallymap.schemas import string_columns_ddl
from tallymap.session import register_module_by_value

register_module_by_value(__name__)

MARGINS = ("county_desc", "party_cd", "age_group")
_CELL_KEY = ("election_date", *MARGINS)


def _build_roster_cells(roster: DataFrame, calendar: Calendar) -> DataFrame:
    """Return partial roster counts per cell, pre-aggregated by birth year before exploding by election."""
    valid_rows = filter_valid_ids(roster).dropna(subset=["county_desc", "party_cd"])
    by_birth_year = valid_rows.withColumn("born", birth_year()).groupBy(
        "county_desc", "party_cd", "born"
    )
    cohorts = by_birth_year.agg(F.count("*").alias("roster_count"))
    election_cohorts = cohorts.withColumn(
        "position", calendar.each_position()
    ).withColumns(
        {
            "election_date": calendar.date_at("position"),
            "age_group": age_group(
                age_in_year(calendar.year_at("position"), F.col("born"))
            ),
        }
    )
    return election_cohorts.select(*_CELL_KEY, "roster_count")


def _rake_election(cells: pd.DataFrame, num_iterations: int) -> pd.DataFrame:
    published = cells.dropna(subset="registered_count")
    if published.empty:
        return pd.DataFrame()
    raked = (
        cells.dropna(subset="roster_count")
        .drop(columns="registered_count")
        .assign(weight=1.0)
    )
    totals = {
        margin: published.groupby(margin)["registered_count"].sum().clip(lower=0)
        for margin in MARGINS
    }
    targets = {
        margin: raked[margin].map(totals[margin]).fillna(0) for margin in MARGINS
    }
    for margin in MARGINS * num_iterations:
        weighted_totals = (
            (raked["weight"] * raked["roster_count"])
            .groupby(raked[margin])
            .transform("sum")
        )
        raked["weight"] *= (targets[margin] / weighted_totals).where(
            weighted_totals > 0, 0.0
        )
    return raked


def compute_raking_weights(
    roster: DataFrame, stats: DataFrame, calendar: Calendar, num_iterations: int
) -> DataFrame:
    """Compute a `weight` per election, county, party and age group, adjusting to each margin `num_iterations` times.

    Spark aggregates both inputs to counties x parties x 5 cells per election, regardless of population
    size. Elections are then raked in parallel, avoiding a shuffle per adjustment.
    """
    published = registration_counts(stats, calendar, key=_CELL_KEY)
    cells = sum_by_key(_CELL_KEY, _build_roster_cells(roster, calendar), published)
    schema = f"{string_columns_ddl(_CELL_KEY)}, roster_count bigint, weight double"
    return cells.groupBy("election_date").applyInPandas(
        lambda pdf: _rake_election(pdf, num_iterations), schema
    )
