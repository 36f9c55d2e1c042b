"""Access to a directory of source tables, cleaned for use in the query plans."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallymap.operators.skew import detect_hot_keys
from tallymap.plans.buckets import latest_election_with_registrations, turnout_buckets
from tallymap.plans.elections import Calendar
from tallymap.plans.voters import distinct_voters, roster_profiles
from tallymap.session import scratch_folder
from tallymap.sources.features import parse_features
from tallymap.sources.store import Store
from tallymap.sources.tables import clean_county_stats, clean_fields, read_table

OUTPUT_SETTING = "spark.tallymap.output"


@dataclass(frozen=True)
class Dataset:
    """The source tables in `data_dir`, each stored as a `<table>.parquet` file or directory."""

    spark: SparkSession
    data_dir: str

    def raw(self, table: str) -> DataFrame:
        """Read a source table without cleaning it."""
        return read_table(self.spark, self.data_dir, table)

    @cached_property
    def history(self) -> DataFrame:
        """Cleaned voting records."""
        return clean_fields(self.raw("vote_history"))

    @cached_property
    def roster(self) -> DataFrame:
        """The cleaned snapshot of registrations."""
        return clean_fields(self.raw("voter_roster"))

    @cached_property
    def stats(self) -> DataFrame:
        """Cleaned rows from all statistics files."""
        return clean_fields(self.raw("voter_stats"))

    @cached_property
    def county_stats(self) -> DataFrame:
        """Cleaned statistics with identical rows aggregated per county, for jobs that do not need precinct detail."""
        return clean_county_stats(self.raw("voter_stats"))

    @cached_property
    def changes(self) -> DataFrame:
        """The cleaned roster change log."""
        return clean_fields(self.raw("roster_changes"))

    @cached_property
    def features(self) -> DataFrame:
        """Parsed county GeoJSON features."""
        return parse_features(self.raw("county_features"))

    @cached_property
    def stats_listing(self) -> list[str]:
        """Sorted file names in the statistics directory: about one per election, regardless of population size."""
        return sorted(name for (name,) in self.raw("stats_files").collect())

    @cached_property
    def listed_elections(self) -> Calendar:
        """The elections that have a statistics file."""
        return Calendar.from_file_names(self.stats_listing)

    @cached_property
    def held_elections(self) -> Calendar:
        """The elections with at least one vote, whether or not they have a statistics file."""
        return Calendar.from_history(self.history)

    @cached_property
    def newest_election(self) -> Calendar:
        """A calendar containing only the latest election in the turnout table."""
        return latest_election_with_registrations(self.stats, self.listed_elections)

    @cached_property
    def hot_ids(self) -> list[str]:
        """Hot `ncid` keys, detected by sampling, that have too many history and roster rows for one task."""
        return detect_hot_keys(
            self.history.select("ncid").union(self.roster.select("ncid")), "ncid"
        )

    def voters(self, calendar: Calendar | None = None) -> DataFrame:
        """Return one row per election and voter, partitioned by `ncid`. Defaults to all listed elections."""
        return distinct_voters(
            self.history,
            self.listed_elections if calendar is None else calendar,
            self.hot_ids,
        )

    def profiles(self) -> DataFrame:
        """Return the roster attributes needed for turnout, ready to join on `ncid`."""
        return roster_profiles(self.roster, hot=self.hot_ids)

    def turnout(self, calendar: Calendar | None = None) -> DataFrame:
        """Build the turnout table for the given elections. Defaults to all listed elections."""
        calendar = self.listed_elections if calendar is None else calendar
        return turnout_buckets(self.history, self.roster, self.county_stats, calendar)


def query_store(spark: SparkSession, query_name: str) -> Store:
    """Return a query's output store under `spark.tallymap.output`, or in a new scratch directory if that is unset."""
    root = spark.conf.get(OUTPUT_SETTING, None)
    return Store(
        spark,
        (
            f"{root.rstrip('/')}/{query_name}"
            if root
            else scratch_folder(spark, query_name)
        ),
    )
