"""Voting behaviour queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymap.people import ballots, eligibility, habits
from tallymap.plans.dataset import Dataset


def district_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered voter turnout for every congress, senate and house district."""
    data = Dataset(spark, data_dir)
    return eligibility.turnout_per_district(data.history, data.roster)


def turnout_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnout by sex and single year of age, a finer grain than the five age groups."""
    data = Dataset(spark, data_dir)
    return eligibility.turnout_per_age(data.history, data.roster)


def registration_cohort_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnout and first-time voter counts per registration-year cohort and election."""
    data = Dataset(spark, data_dir)
    return eligibility.turnout_per_cohort(data.history, data.roster)


def household_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnout counts by household size, including households in which every member voted."""
    data = Dataset(spark, data_dir)
    return eligibility.turnout_per_household_size(data.history, data.roster)


def voter_participation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each voter's vote count, first and last election, participation pattern and longest streak."""
    data = Dataset(spark, data_dir)
    return habits.summarize_voter_history(data.history, data.held_elections)


def voter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of elections, count the voters in the earlier one who also voted in the later one."""
    return habits.retention(Dataset(spark, data_dir).history)


def lapsed_voters(
    spark: SparkSession, data_dir: str, recent_elections: int = 4
) -> DataFrame:
    """Return active registrants who voted in none of the most recent elections, for outreach and list maintenance."""
    data = Dataset(spark, data_dir)
    return habits.lapsed_registrants(data.history, data.roster, recent_elections)


def frequent_election_sets(
    spark: SparkSession, data_dir: str, min_support: float = 0.1
) -> DataFrame:
    """Return the sets of elections where at least `min_support` of voters voted in every election in the set."""
    return habits.frequent_sets(Dataset(spark, data_dir).history, min_support)


def voting_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vote counts and shares by voting method for each election and county."""
    return ballots.count_votes_by_method(Dataset(spark, data_dir).history)


def party_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the party transition matrix between voters' consecutive votes."""
    return ballots.party_switches(Dataset(spark, data_dir).history)
