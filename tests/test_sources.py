"""Test file readers and writers. The malformed lines are synthetic test data."""

import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tallymap.errors import InputError
from tallymap.schemas import TABLE_SCHEMAS
from tallymap.session import literal_table
from tallymap.sources import delimited
from tallymap.sources.csv_files import (
    read_csv,
    read_csv_numbered,
    write_csv,
    write_partitioned_csv,
)
from tallymap.sources.features import read_feature_collections
from tallymap.sources.layout import restore_raw_files
from tallymap.sources.tables import read_table
from tests.odd_rows import feature, make_unit_square
from tests.support import to_multiset, read_tables

LAYOUT = ("a", "b", "c")


@pytest.fixture
def lines_of(spark, tmp_path):
    def write_and_read(content: bytes):
        (tmp_path / "data.txt").write_bytes(content)
        return delimited.read_lines(spark, str(tmp_path / "data.txt"), ["file_name"])

    return write_and_read


def test_tolerant_reader_pads_truncates_or_drops_malformed_lines(lines_of):
    content = b'1\t2\t3\r\n\n\r\nshort\n1\t2\t3\t4\n"open\t\t""\nbad\xf1\t2\t3\n'
    content += b"x" * 21 + b"\n" + b"y" * 20 + b"\r\n"
    parsed_df = delimited.parse_tolerantly(
        lines_of(content), LAYOUT, LAYOUT, max_line_bytes=20
    ).select(*LAYOUT)
    expected = [
        ("1", "2", "3"),
        ("1", "2", "3"),
        ("short", None, None),
        ('"open', None, '""'),
        ("y" * 20, None, None),
    ]
    assert to_multiset(parsed_df) == Counter(expected)


def test_line_is_assigned_first_matching_class(lines_of):
    lines_df = lines_of(b"\n" + b"\xff" * 9 + b"\n\xff\n\t\n\t\t\t\n\t\t\n")
    classes = lines_df.select(
        delimited.line_class(len(LAYOUT), max_line_bytes=8)
    ).collect()
    assert tuple(line_class for (line_class,) in classes) == delimited.LINE_CLASSES


def test_strict_reader_ignores_empty_lines(lines_of):
    assert to_multiset(
        delimited.parse_strictly(lines_of(b"\n1\t\t3\r\n\r\n"), LAYOUT).select(*LAYOUT)
    ) == {("1", None, "3"): 1}


@pytest.mark.parametrize(
    ("line", "fault"),
    [(b"1\t2", "short"), (b"1\t2\t3\t", "wide"), (b"\t\t\xf1", "undecodable")],
)
def test_strict_reader_raises_on_malformed_line_even_if_all_columns_are_pruned(
    lines_of, line, fault
):
    with pytest.raises(
        InputError, match=f"data.txt: {fault} line"
    ), delimited.refusing_malformed():
        delimited.parse_strictly(lines_of(b"1\t2\t3\n" + line), LAYOUT).count()


def test_raw_files_are_restored_byte_for_byte(spark, odd_dir, tmp_path):
    expected = defaultdict(bytes)
    for line in read_tables(odd_dir)["extract_lines"]:
        expected[line["folder"], line["file_name"]] += line["line_bytes"] + b"\n"

    root = restore_raw_files(
        read_table(spark, odd_dir, "extract_lines").repartition(4),
        str(tmp_path / "root"),
    )
    for (folder, file_name), content in expected.items():
        assert (
            b"".join(
                part.read_bytes()
                for part in sorted(Path(root, folder, file_name).glob("part-*"))
            )
            == content
        )


def test_restore_raw_files_rejects_path_traversal(spark, tmp_path):
    lines_df = literal_table(
        spark, [(1, "../up", "a.txt", b"x")], TABLE_SCHEMAS["extract_lines"]
    )
    with pytest.raises(InputError, match="not a plain"):
        restore_raw_files(lines_df, str(tmp_path / "root"))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " padded ",
        "a,b",
        'say "hi"',
        "back\\slash",
        "O'DALE",
        "CÉDAR 𝒵",
        "#hash",
        "text",
        "null",
    ]
    schema = "text string, rate double"
    df = literal_table(
        spark, [(text, 1 / 3e5) for text in texts] + [("x", None)], schema
    )
    write_csv(df, str(tmp_path / "csv"))
    assert to_multiset(read_csv(spark, str(tmp_path / "csv"), schema)) == to_multiset(
        df
    )


def test_row_numbers_follow_file_order_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    write_csv(session.range(5000, 0, -1, numPartitions=3), str(tmp_path / "csv"))
    numbered_df = read_csv_numbered(session, str(tmp_path / "csv"), "id bigint")
    assert to_multiset(numbered_df) == Counter(enumerate(range(5000, 0, -1), start=1))


def test_empty_partition_is_written_as_header_only_csv(spark, tmp_path):
    write_partitioned_csv(
        literal_table(spark, [("a", "1")], "day string, id string"),
        str(tmp_path / "lists"),
        "day",
        "ab",
    )
    csv_by_partition = {
        part.parent.name: part.read_text()
        for part in tmp_path.glob("lists/*/part-*.csv")
    }
    assert csv_by_partition == {"day=a": "id\n1\n", "day=b": "id\n"}


def test_geojson_features_are_numbered_by_position(spark, tmp_path):
    geometry = {"type": "Polygon", "coordinates": make_unit_square(0, 0)}
    features = [json.loads(feature("Ash ", geometry)), {"id": "x", "properties": None}]
    (tmp_path / "map.geojson").write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=2)
    )
    first, second = sorted(
        read_feature_collections(spark, str(tmp_path / "map.geojson")).collect()
    )
    assert (*first[:3], json.loads(first.geometry)) == (1, "Ash ", "ASH ", geometry)
    assert tuple(second) == (2, "", "", None)
