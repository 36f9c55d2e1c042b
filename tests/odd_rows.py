"""Generators for small source tables containing edge-case values.

All names, addresses and phone numbers are synthetic, and the text is intentionally corrupted.
"""

import json
import random
from datetime import date, datetime, timedelta

from tallymap.functions.demographics import ADULT_AGE_GROUPS, INVALID_AGE_GROUP
from tallymap.schemas import (
    HISTORY_FIELDS,
    HISTORY_FILE,
    ROSTER_FIELDS,
    ROSTER_FILE,
    STATS_FIELDS,
)
from tests.support import to_tsv_line

COUNTIES = [
    "ASH",
    "BIRCH",
    "CÉDAR",
    "O'DALE, EAST",
    "ELM",
    "FIR",
    "#GUM\\",
    "𝒵ETA",
    "ｙEW",
]
LISTED_LABELS = [
    "02/29/2020",
    "11/08/2022",
    "10/03/2023",
    "11/05/2024",
    "11/04/2025",
    "13/45/2021",
]
# These push the election count beyond what a single 64-bit bitmask can hold.
MINOR_LABELS = [
    f"{date(2010, 1, 5) + timedelta(weeks=5 * i):%m/%d/%Y}" for i in range(66)
]
HOT_ID = "P000"

_MALFORMED_DATES = [
    "11/4/2025",
    "2025-11-04",
    "00/00/0000",
    "02/29/2023",
    "04/31/2020",
    "11/04/0000",
    "11/04/2025 ",
    "١١/04/2025",
]
_MALFORMED_YEARS = [
    "unk",
    "0",
    "2091",
    "19.5",
    " 1990 ",
    "+1990",
    "-2147483648",
    "2147483648",
    "1e3",
]
_MALFORMED_COUNTS = [
    "0",
    "-1",
    "-40",
    "+2",
    " 3 ",
    "n/a",
    "3 est",
    "1,024",
    "12.9",
    "5000000000",
    "99999999999999999999",
]
_FIRST_NAMES = [
    "ANN",
    "ANNA",
    "ANNE",
    "AN",
    "NAN",
    "ZOË",
    "ZOE",
    "ZO𝒵",
    " ann ",
    "MARY  JO",
    "MARY JO",
]


class _RawFieldGenerator(random.Random):
    """Generate raw field values: usually valid and quoted, occasionally blank, malformed or incorrectly quoted."""

    def raw(self, typical_values, edge_cases=()):
        value = (
            self.choice(typical_values)
            if self.random() > 0.12
            else self.choice([None, "", "  ", *edge_cases])
        )
        if value is None:
            return None
        return (
            self.choices(['"{}"', "{}", '"{}', ' "{}"  '], [17, 1, 1, 1])[0].format(
                value
            )
            or None
        )

    def ncid(self):
        return self.raw(
            [HOT_ID] * 75 + [f"P{i:03}" for i in range(150)],
            ["ncid", " NCID ", "p001", "P001 "],
        )

    def county(self):
        return self.raw(
            [COUNTIES[0]] * 3 + COUNTIES, ["ash", "ASH ", " birch", "NOWHERE"]
        )

    def codes(self):
        return {
            "party_cd": self.raw(["DEM", "REP"], ["dem", "REP ", "All", "UNA"]),
            "race_code": self.raw(["W"], ["B", "a,b"]),
            "ethnic_code": self.raw(["NL"], ["HL"]),
            "sex_code": self.raw(["F"], ["M", " F"]),
        }

    def profile(self):
        birth_year = self.raw(
            ["1959", "1960", "1990", "1990", "1999", "2007"], _MALFORMED_YEARS
        )
        return {
            "ncid": self.ncid(),
            "county_desc": self.county(),
            "birth_year": birth_year,
            **self.codes(),
        }

    def instant(self):
        """Return a random timestamp on a coarse grid, so ties and exact gaps of 1 hour, 21 days and 45 days occur."""
        start = self.choice(
            [datetime(2025, 11, 4)] * 8
            + [datetime(2020, 2, 29), datetime(1969, 12, 31)]
        )
        days = self.choice([0, 1, 6, 21, 22, 45, 46])
        hours = self.choice([0, 1, 2, 4, 23])
        return start + timedelta(
            days=days, hours=hours, microseconds=self.choice([0, 0, 0, 1])
        )


def _make_header_row(fields):
    return {field: f'"{field}"' for field in fields}


def _stats_file_name(label):
    return f"voter_stats_{label[6:]}{label[:2]}{label[3:5]}.txt"


def _generate_history_rows(rng):
    rows = [
        {
            "ncid": rng.ncid(),
            "county_desc": rng.county(),
            "election_lbl": rng.raw(
                LISTED_LABELS * 30 + MINOR_LABELS, _MALFORMED_DATES
            ),
            "election_desc": rng.raw(
                ["GENERAL"], ["general", " GENERAL", "A, B \\ C", "x" * 5000]
            ),
            "voting_method": rng.raw(
                ["POSTAL", "EARLY SITE"], ["early  site", " postal"]
            ),
            "voted_party_cd": rng.raw(["DEM", "REP"], ["dem ", "UNA"]),
            "pct_label": rng.raw(["01", "02"], ["01 "]),
            "loaded_at": rng.instant(),
        }
        for _ in range(900)
    ]
    rows += [
        {"ncid": "P007", "election_lbl": label, "loaded_at": rng.instant()}
        for label in MINOR_LABELS
    ]
    return [
        {**_make_header_row(HISTORY_FIELDS), "loaded_at": rng.instant()},
        *rows,
        *rng.sample(rows, 60),
    ]


def _generate_roster_rows(rng):
    rows = [
        {
            **rng.profile(),
            "first_name": rng.raw(_FIRST_NAMES),
            "last_name": rng.raw(["VELD", "ORNE"], ["veld"]),
            "street_address": rng.raw(
                ["1 MAIN ST", "2 OAK RD", f"{rng.randrange(40)} ELM LN"], ["1  main st"]
            ),
            "zip_code": rng.raw(["90000"], ["90001"]),
            "phone_number": rng.raw(["5550100", "5550101", "0000000"], ["0"]),
            "status_cd": rng.raw(["A", "A", "I", "R"], ["a"]),
            "registr_dt": rng.raw(
                ["01/05/2010", "02/29/2020", "11/04/2025", "11/05/2025", "10/10/1582"],
                _MALFORMED_DATES,
            ),
            **{
                field: rng.raw(["1", "2"], ["01"])
                for field in ("congress_dist", "senate_dist", "house_dist")
            },
        }
        for _ in range(280)
    ]
    duplicate_voter = dict(
        first_name="ILKA",
        middle_name="Y",
        last_name="QUORN",
        birth_year="1944",
        phone_number="5550199",
    )
    rows += [
        {
            "ncid": ncid,
            "street_address": "9 HILL CT",
            "zip_code": "90002",
            **duplicate_voter,
        }
        for ncid in ("Q1", "Q2")
    ]
    return [_make_header_row(ROSTER_FIELDS), *rows, *rng.sample(rows, 20)]


def _generate_stats_rows(rng):
    labels_by_file = {
        _stats_file_name(label): label
        for label in [*LISTED_LABELS, MINOR_LABELS[0]]
        if label != "11/08/2022"
    }
    rows = []
    for file_name, label in {
        **labels_by_file,
        "voter_stats_100% + old.txt": "11/04/2025",
    }.items():
        rows.append({**_make_header_row(STATS_FIELDS), "file_name": file_name})
        rows += [
            {
                "file_name": file_name,
                "county_desc": rng.county(),
                "election_date_raw": rng.raw([label], LISTED_LABELS),
                "stats_type": rng.raw(["voter", "Voter"], ["history", "voter "]),
                "precinct_abbrv": rng.raw(["01", "02"]),
                "age_group": rng.raw([*ADULT_AGE_GROUPS, INVALID_AGE_GROUP]),
                "total_voters": rng.raw(["1", "4", "9", "15", "30"], _MALFORMED_COUNTS),
                **rng.codes(),
            }
            for _ in range(130)
        ]
    return rows + rng.sample(rows, 30)


def _generate_roster_changes(rng):
    change_types = ["add", "add", "update", "remove", "REMOVE"]
    rows = [
        {
            "change_id": change_id,
            "changed_at": rng.instant(),
            "change_type": rng.choice(change_types),
            **rng.profile(),
        }
        for change_id in rng.sample(range(-50, 5000), 260)
    ]
    return rows + rng.sample(rows, 30)


def _generate_extract_lines(rng, history, roster, stats):
    corruptions = [
        lambda line: b"",
        lambda line: line + b"\textra",
        lambda line: line[: len(line) * 3 // 4],
        lambda line: line + b"\xf1",
        lambda line: b"\xed\xa0\x80" + line,
    ]
    lines = [
        (HISTORY_FILE, to_tsv_line(row, HISTORY_FIELDS).encode()) for row in history
    ]
    lines += [(ROSTER_FILE, to_tsv_line(row, ROSTER_FIELDS).encode()) for row in roster]
    lines = [
        (file_name, rng.choice(corruptions)(line) if rng.random() < 0.1 else line)
        for file_name, line in lines
    ]
    lines += [
        (row["file_name"], to_tsv_line(row, STATS_FIELDS).encode()) for row in stats
    ]
    lines += [
        ("voter_stats_20241105.txt", b"too\tshort"),
        ("voter_stats_20200229.txt", b"\xff" + b"\t" * 11),
    ]
    lines += [
        ("voter_stats_20251104.txt", b""),
        ("notes.txt", b"unrelated"),
        ("Vote_History.txt", b"wrong case"),
    ]
    return [
        {
            "line_id": line_id,
            "folder": rng.choice(["0001", "first try+50%", "late=yes"]),
            "file_name": file_name,
            "line_bytes": line + rng.choice([b"", b"\r"]),
        }
        for line_id, (file_name, line) in enumerate(lines)
    ]


def make_unit_square(x, y):
    """Return the GeoJSON polygon coordinates of a unit square with its lower-left corner at (x, y)."""
    return [[[x, y], [x + 1.0, y], [x + 1, y + 1], [x, y + 1], [x, y]]]


def feature(county_name, geometry):
    return json.dumps(
        {"type": "Feature", "properties": {"County": county_name}, "geometry": geometry}
    )


def _generate_geojson_features():
    raw_features = [
        feature(
            name.title(),
            {"type": "Polygon", "coordinates": make_unit_square(i % 4, i // 4)},
        )
        for i, name in enumerate(COUNTIES[:-1])
    ]
    raw_features += [
        feature(
            "Ash",
            {
                "type": "MultiPolygon",
                "coordinates": [make_unit_square(4, 2), make_unit_square(9, 9)],
            },
        ),
        feature(" Elm", {"type": "Polygon", "coordinates": make_unit_square(-1, -0.0)}),
        feature(None, {"type": "Point", "coordinates": [1, 1]}),
        feature("Lake", None),
        feature("Empty", {"type": "Polygon", "coordinates": []}),
        json.dumps(
            {
                "properties": "none",
                "geometry": {"type": "Polygon", "coordinates": make_unit_square(0, 2)},
            },
            indent=1,
        ),
        feature("Birch", {"type": "Polygon", "coordinates": make_unit_square(3, 0)})[
            :-9
        ],
        feature("Fir", None) + " trailing",
        f"[{feature('Elm', None)}]",
        "{'properties': {'County': 'Ash'}}",
        "null",
        "",
    ]
    return [
        {"feature_id": 100 * i - 300, "feature_json": text}
        for i, text in enumerate(raw_features)
    ]


def generate_edge_case_tables(seed=7):
    rng = _RawFieldGenerator(seed)
    history = _generate_history_rows(rng)
    roster = _generate_roster_rows(rng)
    stats = _generate_stats_rows(rng)
    listed_files = [
        *map(_stats_file_name, LISTED_LABELS),
        "voter_stats_20260303.txt",
        "voter_stats_100% + old.txt",
        "notes.txt",
    ]
    return {
        "vote_history": history,
        "voter_roster": roster,
        "voter_stats": stats,
        "stats_files": [{"file_name": file_name} for file_name in listed_files],
        "roster_changes": _generate_roster_changes(rng),
        "extract_lines": _generate_extract_lines(rng, history, roster, stats),
        "county_features": _generate_geojson_features(),
    }
