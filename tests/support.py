"""Test helpers for comparing results and reading job outputs."""

import json
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadloom.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (data_dir / f"{name}.parquet").exists():
                connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(
                    name
                )
        return pa.table(connection.sql(statement))


def write_tables(data_dir: Path, **tables: list[tuple]) -> Path:
    """Write rows to `data_dir` as Parquet input tables. Requires an active SparkSession."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return data_dir


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, tolerance=1e-9
):
    """Assert equal columns, types and rows, ignoring row order. Floats may differ by `tolerance`."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def _to_sorted_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by the first column."""
    return df.toArrow().sort_by(df.columns[0]).to_pandas()


def collect_sorted_rows(df: DataFrame, *sort_cols: str) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(*(sort_cols or df.columns)).collect()]


def read_report(output_dir: Path | str, name: str):
    """Read a report, stored either as a single JSON document or as a JSON Lines table."""
    reports_dir = Path(output_dir) / "reports"
    if (reports_dir / name).is_dir():
        part_files = sorted((reports_dir / name).glob("*.json"))
        return [
            json.loads(line)
            for path in part_files
            for line in path.read_text().splitlines()
        ]
    return json.loads((reports_dir / f"{name}.json").read_text())


def read_csv_headers(output_dir: Path | str, name: str) -> set[str]:
    """Return the distinct header lines across the part files of a CSV export."""
    part_files = (Path(output_dir) / "csv" / name).glob("*.csv")
    return {path.read_text().splitlines()[0] for path in part_files}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_file_scans(df: DataFrame) -> int:
    """Execute `df` and count the file scans in its final plan. Reused exchanges add no scans."""
    df.toArrow()
    return (
        get_executed_plan(df).partition("\n+- == Initial Plan ==")[0].count("FileScan")
    )
