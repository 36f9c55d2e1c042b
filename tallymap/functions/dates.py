"""Helpers for election labels (`MM/DD/YYYY`), ISO dates and load dates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Days after an election within which counties are expected to report its votes.
REPORTING_DAYS = 21

# Validate dates with a regex, which is much cheaper than parsing every history row.
_MONTH_DAY_PATTERN = "(?:0[1-9]|1[0-2])/(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])/(?:29|30)|(?:0[13578]|1[02])/31"
_MULTIPLE_OF_FOUR_PATTERN = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR_PATTERN = (
    f"[0-9][0-9]{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00"
)
_VALID_DATE_PATTERN = rf"\A(?:(?:{_MONTH_DAY_PATTERN})/(?!0000)[0-9]{{4}}|02/29/(?:{_LEAP_YEAR_PATTERN}))\z"

_LENIENT_DATE_PATTERN = r"\A *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *\z"


def is_valid_date(col_name: str) -> Column:
    """Check whether the column is a valid calendar date in strict `MM/DD/YYYY` format."""
    return F.rlike(col_name, F.lit(_VALID_DATE_PATTERN))


def label_to_iso(col_name: str) -> Column:
    """Convert `MM/DD/YYYY` to `YYYY-MM-DD` without validating the input."""
    return F.expr(
        f"concat(substr({col_name}, 7), '-', replace(substr({col_name}, 1, 5), '/', '-'))"
    )


def iso_to_label(col_name: str) -> Column:
    """Convert `YYYY-MM-DD` to an `MM/DD/YYYY` label."""
    return F.expr(
        f"concat(replace(substr({col_name}, 6), '-', '/'), '/', substr({col_name}, 1, 4))"
    )


def try_label_to_iso(col_name: str) -> Column:
    """Convert `MM/DD/YYYY` to `YYYY-MM-DD`, returning null for other formats and invalid dates."""
    return F.when(is_valid_date(col_name), label_to_iso(col_name))


def lenient_label_to_iso(col_name: str) -> Column:
    """Convert `M/D/YYYY` (padding optional) to `YYYY-MM-DD` without calendar validation; null for other formats."""
    month, day, year = (
        F.get(F.split(F.trim(col_name), "/"), index) for index in range(3)
    )
    iso_date = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(F.col(col_name).rlike(_LENIENT_DATE_PATTERN), iso_date)


def iso_year(col_name: str) -> Column:
    """Extract the year from a `YYYY-MM-DD` column."""
    return F.substring(col_name, 1, 4).cast("int")


def epoch_period(col_name: str, days: int) -> Column:
    """Return the index of the `days`-day period containing a timestamp, counted from the Unix epoch."""
    micros = f"unix_micros({col_name})"
    period_micros = days * MICROS_PER_DAY
    return F.expr(
        f"int(({micros} - pmod({micros}, {period_micros})) div {period_micros})"
    )


def to_utc_date(col_name: str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(epoch_period(col_name, days=1))


def reporting_delay() -> Column:
    """Return the days from a voting record's election to its load date, or null if its label is not a valid date."""
    return F.datediff(
        to_utc_date("loaded_at"), try_label_to_iso("election_lbl").cast("date")
    )


def is_late_arrival(reporting_days: int = REPORTING_DAYS) -> Column:
    """Check whether a voting record arrived after the reporting period; null if its label is not a valid date."""
    return reporting_delay() > reporting_days
