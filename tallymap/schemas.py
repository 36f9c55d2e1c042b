"""Field layouts of the source files, and the keys and schemas of the tables built from them."""

from collections.abc import Iterable

# Fields of the three tab-delimited files, in file order.
HISTORY_FIELDS = (
    "county_id",
    "county_desc",
    "voter_reg_num",
    "election_lbl",
    "election_desc",
    "voting_method",
    "voted_party_cd",
    "voted_party_desc",
    "pct_label",
    "pct_description",
    "ncid",
    "site_county_id",
    "site_county_desc",
    "vtd_label",
    "vtd_description",
)
ROSTER_FIELDS = (
    "county_id",
    "county_desc",
    "voter_reg_num",
    "ncid",
    "last_name",
    "first_name",
    "middle_name",
    "name_suffix",
    "status_cd",
    "status_desc",
    "reason_cd",
    "reason_desc",
    "street_address",
    "city_desc",
    "state_cd",
    "zip_code",
    "mail_addr1",
    "mail_addr2",
    "mail_addr3",
    "mail_addr4",
    "mail_city",
    "mail_state",
    "mail_zip",
    "phone_number",
    "confidential_ind",
    "registr_dt",
    "race_code",
    "ethnic_code",
    "party_cd",
    "sex_code",
    "birth_year",
    "registr_source",
    "birth_state",
    "id_shown",
    "precinct_abbrv",
    "precinct_desc",
    "town_abbrv",
    "town_desc",
    "ward_abbrv",
    "ward_desc",
    "congress_dist",
    "court_dist",
    "judicial_dist",
    "senate_dist",
    "house_dist",
    "commission_abbrv",
    "commission_desc",
    "township_abbrv",
    "township_desc",
    "school_abbrv",
    "school_desc",
    "fire_abbrv",
    "fire_desc",
    "water_abbrv",
    "water_desc",
    "sewer_abbrv",
    "sewer_desc",
    "sanitary_abbrv",
    "sanitary_desc",
    "rescue_abbrv",
    "rescue_desc",
    "borough_abbrv",
    "borough_desc",
    "other_abbrv",
    "other_desc",
    "vtd_abbrv",
    "vtd_desc",
)
STATS_FIELDS = (
    "county_desc",
    "election_date_raw",
    "stats_type",
    "precinct_abbrv",
    "vtd_abbrv",
    "party_cd",
    "race_code",
    "ethnic_code",
    "sex_code",
    "age_group",
    "total_voters",
    "update_date_raw",
)

HISTORY_FILE = "vote_history.txt"
ROSTER_FILE = "voter_roster.txt"
STATS_FILE_PREFIX = "voter_stats_"
STATS_FILE_SUFFIX = ".txt"
ANY_STATS_FILE = f"{STATS_FILE_PREFIX}*{STATS_FILE_SUFFIX}"
DATED_STATS_FILE = f"{STATS_FILE_PREFIX}{'[0-9]' * 8}{STATS_FILE_SUFFIX}"

PERSON_CODES = ("party_cd", "race_code", "ethnic_code", "sex_code")
CODES = (*PERSON_CODES, "age_group")
COUNTS = ("registered_count", "voted_count")

# Columns of the statistics, voting records and registrations that are needed to compute turnout.
COUNT_FIELDS = (
    "county_desc",
    "election_date_raw",
    "stats_type",
    *CODES,
    "total_voters",
)
BALLOT_FIELDS = ("election_lbl", "ncid", "county_desc")
PROFILE_FIELDS = ("county_desc", *PERSON_CODES, "birth_year")
REGISTRATION_FIELDS = ("ncid", *PROFILE_FIELDS)

COUNTY_KEY = ("election_date", "county_desc")
BUCKET_KEY = (*COUNTY_KEY, *CODES)
SLICE_KEY = ("election_date", *CODES)


def string_columns_ddl(col_names: Iterable[str]) -> str:
    """Return a DDL schema that declares every column as a string."""
    return ", ".join(f"{name} string" for name in col_names)


TURNOUT_SCHEMA = f"{string_columns_ddl(BUCKET_KEY)}, registered_count bigint, voted_count bigint, turnout_rate double"

# The source tables hold raw, uncleaned values. Timestamps are in UTC.
TABLE_SCHEMAS = {
    "vote_history": f"{string_columns_ddl(HISTORY_FIELDS)}, loaded_at timestamp",
    "voter_roster": string_columns_ddl(ROSTER_FIELDS),
    "voter_stats": f"{string_columns_ddl(STATS_FIELDS)}, file_name string",
    "stats_files": "file_name string",
    "roster_changes": (
        f"change_id bigint, changed_at timestamp, change_type string, {string_columns_ddl(REGISTRATION_FIELDS)}"
    ),
    "extract_lines": "line_id bigint, folder string, file_name string, line_bytes binary",
    "county_features": "feature_id bigint, feature_json string",
}
