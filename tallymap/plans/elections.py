"""Elections and the ordered election calendar that a job processes."""

import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.errors import InputError, NoMatchingStatsError
from tallymap.functions.arrays import literal_array
from tallymap.plans.election_days import distinct_election_dates
from tallymap.schemas import (
    ANY_STATS_FILE,
    DATED_STATS_FILE,
    STATS_FILE_PREFIX,
    STATS_FILE_SUFFIX,
)
from tallymap.session import literal_table

log = logging.getLogger(__name__)

_ELECTION_DATE_PATTERNS = (
    re.compile(r"(?P<month>[0-9]{1,2})/(?P<day>[0-9]{1,2})/(?P<year>[0-9]{4})"),
    re.compile(r"(?P<year>[0-9]{4})-?(?P<month>[0-9]{2})-?(?P<day>[0-9]{2})"),
)


@dataclass(frozen=True, order=True)
class Election:
    """An election identified by a `YYYY-MM-DD` string, which is not validated as a calendar date."""

    date: str

    @classmethod
    def parse(cls, text: str) -> "Election":
        """Parse an election date in `M/D/YYYY`, `YYYY-MM-DD` or `YYYYMMDD` format."""
        for pattern in _ELECTION_DATE_PATTERNS:
            if match := pattern.fullmatch(text):
                return cls("{year}-{month:0>2}-{day:0>2}".format_map(match.groupdict()))
        raise InputError(
            f"{text!r} is not an election day; write it as MM/DD/YYYY or YYYY-MM-DD."
        )

    @classmethod
    def of_stats_file(cls, file_name: str) -> "Election | None":
        """Parse the election from a statistics file name, or return None if the name is malformed."""
        if not fnmatchcase(file_name, DATED_STATS_FILE):
            return None
        return cls.parse(
            file_name.removeprefix(STATS_FILE_PREFIX).removesuffix(STATS_FILE_SUFFIX)
        )

    @property
    def year(self) -> int:
        """The election year, used to calculate ages."""
        return int(self.date[:4])

    @property
    def label(self) -> str:
        """The date in the `MM/DD/YYYY` format that history and statistics rows must use."""
        return f"{self.date[5:7]}/{self.date[8:]}/{self.date[:4]}"

    @property
    def stats_file(self) -> str:
        """The name of the file with this election's registration counts."""
        return f"{STATS_FILE_PREFIX}{self.date.replace('-', '')}{STATS_FILE_SUFFIX}"


class Calendar:
    """Elections sorted by date; an election's `position` is its zero-based index.

    There is one entry per election date regardless of population size, so the list is inlined into query plans
    as literals. Filters on it are pushed down to the scan, and lookups need no join.
    """

    def __init__(self, elections: Iterable[Election]):
        self.elections = tuple(sorted(set(elections)))
        self.dates = [election.date for election in self.elections]
        self.labels = [election.label for election in self.elections]
        self.stats_files = [election.stats_file for election in self.elections]

    @classmethod
    def from_file_names(cls, file_names: Iterable[str]) -> "Calendar":
        """Build a calendar from statistics file names, ignoring malformed names."""
        return cls(filter(None, map(Election.of_stats_file, file_names)))

    @classmethod
    def from_history(cls, history: DataFrame) -> "Calendar":
        """Build a calendar from the valid dates with at least one vote."""
        return cls(
            Election(date) for (date,) in distinct_election_dates(history).collect()
        )

    def __len__(self) -> int:
        return len(self.elections)

    def __iter__(self) -> Iterator[Election]:
        return iter(self.elections)

    def __getitem__(self, positions: slice) -> "Calendar":
        return Calendar(self.elections[positions])

    def only(self, election: Election) -> "Calendar":
        """Return a calendar with only the given election, or an empty calendar if it is not present."""
        return Calendar({election}.intersection(self))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one `election_date` row per election."""
        return literal_table(spark, zip(self.dates), "election_date string")

    def position_of_label(self, col_name: str) -> Column:
        """Return the position of the election whose label matches exactly, or -1."""
        return _position_in(self.labels, col_name)

    def position_of_file(self, col_name: str) -> Column:
        """Return the position of the election whose statistics file name matches, or -1."""
        return _position_in(self.stats_files, col_name)

    def first_position_from(self, col_name: str) -> Column:
        """Return the position of the first election on or after a `YYYY-MM-DD` date, or `len(self)` if none exists."""
        cases = " ".join(
            f"WHEN {col_name} <= '{date}' THEN {position}"
            for position, date in enumerate(self.dates)
        )
        return F.expr(f"CASE {cases} ELSE {len(self)} END") if cases else F.lit(0)

    def each_position(self) -> Column:
        """Explode each row into one row per election position."""
        return F.explode(literal_array(range(len(self)), "int"))

    def date_at(self, position: Column | str) -> Column:
        """Return the election date at `position`, or null if out of range."""
        return F.get(literal_array(self.dates, "string"), position)

    def label_at(self, position: Column | str) -> Column:
        """Return the election label at `position`, or null if out of range."""
        return F.get(literal_array(self.labels, "string"), position)

    def year_at(self, position: Column | str) -> Column:
        """Return the election year at `position`, or null if out of range."""
        return F.get(
            literal_array((election.year for election in self), "int"), position
        )


def _position_in(values: Sequence[str], col_name: str) -> Column:
    return (
        F.array_position(literal_array(values, "string"), F.col(col_name)) - 1
    ).cast("int")


def is_stats_file(col_name: str) -> Column:
    """Return whether a file name has the statistics prefix and suffix, with or without a well-formed date."""
    return F.col(col_name).startswith(STATS_FILE_PREFIX) & F.col(col_name).endswith(
        STATS_FILE_SUFFIX
    )


def is_dated_stats_file(col_name: str) -> Column:
    """Return whether a file name matches the statistics file pattern with an eight-digit date."""
    return F.col(col_name).rlike(
        rf"\A{STATS_FILE_PREFIX}[0-9]{{8}}{re.escape(STATS_FILE_SUFFIX)}\z"
    )


def stats_file_label(col_name: str) -> Column:
    """Extract the `MM/DD/YYYY` label from a statistics file name that is known to contain a date."""
    digits = F.substring(col_name, len(STATS_FILE_PREFIX) + 1, 8)
    return F.regexp_replace(digits, "(....)(..)(..)", "$2/$3/$1")


def require_stats_files(
    file_names: Sequence[str], location: str, pattern: str = ANY_STATS_FILE
) -> list[str]:
    """Return the file names that match `pattern`, raising `NoMatchingStatsError` if there are none."""
    matching = [name for name in file_names if fnmatchcase(name, pattern)]
    if not matching:
        raise NoMatchingStatsError(
            f"No statistics file in {location} matches {pattern}."
        )
    return matching


def warn_misnamed_files(stats_files: Sequence[str], location: str) -> None:
    """Log a warning for each statistics file whose name has no parsable election date."""
    for name in stats_files:
        if Election.of_stats_file(name) is None:
            log.warning(
                "Ignoring %s in %s: its name does not give an election as YYYYMMDD.",
                name,
                location,
            )


def discover_calendar(
    file_names: Sequence[str], location: str, pattern: str = ANY_STATS_FILE
) -> Calendar:
    """Build the calendar of elections to process from the file names that match `pattern`."""
    matching = require_stats_files(file_names, location, pattern)
    warn_misnamed_files(matching, location)
    return Calendar.from_file_names(matching)
