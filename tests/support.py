"""Test helpers for building small source tables and comparing results."""

import csv
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tallymap.schemas import TABLE_SCHEMAS
from tallymap.sources.store import Store
from tallymap.sql_specs import with_dependencies

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us"),
    "binary": pa.binary(),
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables as Parquet. Omitted tables are empty and omitted fields are null."""
    folder.mkdir(exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        columns = (column.split() for column in ddl.split(", "))
        schema = pa.schema(
            [(column, _ARROW_TYPES[type_name]) for column, type_name in columns]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }


def to_tsv_line(row: dict, fields: tuple[str, ...]) -> str:
    return "\t".join(row.get(field) or "" for field in fields)


def run_duckdb(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the library's SQL specs by name."""
    return [
        tuple(row.values())
        for row in run_duckdb(data_dir, with_dependencies(query)).to_pylist()
    ]


def to_multiset(df: DataFrame) -> Counter:
    """Collect rows as a multiset of tuples, ignoring order but preserving duplicate counts."""
    return Counter(map(tuple, df.collect()))


def _strip_timezone(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    column_types = [(field.name, _strip_timezone(field.type)) for field in table.schema]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(pa.schema(column_types)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a relative tolerance."""
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual.equals(expected):
        for actual_row, expected_row in zip(
            actual.to_pylist(), expected.to_pylist(), strict=True
        ):
            approx_row = expected_row | {
                key: pytest.approx(x, rel=1e-9)
                for key, x in expected_row.items()
                if isinstance(x, float)
            }
            assert actual_row == approx_row, f"{actual_row}\n!=\n{expected_row}"


def read_csv_export(store: Store, name: str) -> list[dict[str, str]]:
    """Read the current version of a CSV export without Spark, preserving row order."""
    part_files = sorted(Path(store.output(name).require().folder).rglob("part-*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    ]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_keys(plan: str) -> list[str]:
    return sorted(
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    )
