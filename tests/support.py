"""Test data builders and assertion helpers."""

import math
import random
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crowdlens.plans.definitions import build_sql_definition
from crowdlens.schemas import INPUT_TABLES
from crowdlens.session import overridden

BASE_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def time_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 1 March 2025 (UTC)."""
    return BASE_TIME + timedelta(**offset)


def post(id: str, **overrides) -> dict:
    """Build a post record from default values and the given overrides."""
    defaults = {
        "source": "reddit",
        "author": "ann",
        "created_at": BASE_TIME,
        "fetched_at": BASE_TIME,
    }
    return {"id": id, "cycle_id": 1, "seq": 1, **defaults, **overrides}


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, row_dicts), schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet, leaving unspecified tables empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def add_input_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Atomically add a part file to an input table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(INPUT_TABLES[table_name], rows), table_dir / "_landing"
    )
    (table_dir / "_landing").rename(table_dir / f"part-{part_number}.parquet")


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def column(df: DataFrame, expression) -> list:
    """Collect the values of one expression in row order."""
    return df.select(expression).toArrow().column(0).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by the file scans after pruning and data skipping."""
    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).longMetric("numOutputRows").value()
        for i in range(leaves.size())
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by the session's tasks while `action` runs."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def make_incompressible_text(seed: int, length: int) -> str:
    """Generate random text that resists shuffle compression."""
    return random.Random(seed).randbytes(length // 2).hex()


def compute_engagement(row: dict) -> int:
    return (row["score"] or 0) + 2 * (row["num_comments"] or 0)


def filter_authored_rows(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["author"] not in (None, "", "[deleted]")]


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(build_sql_definition(query_name)).to_arrow_table()


def _sort_rows(rows: list[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        floats = [value for value in row.values() if isinstance(value, float)]
        return [
            str(value) for value in row.values() if not isinstance(value, float)
        ], floats

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal ignoring order, comparing doubles to nine significant digits."""
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert list(actual_row) == list(expected_row)
        for name, value in expected_row.items():
            if isinstance(value, float) and actual_row[name] is not None:
                is_equal = math.isclose(
                    actual_row[name], value, rel_tol=1e-9, abs_tol=1e-14
                )
            else:
                is_equal = actual_row[name] == value
            assert (
                is_equal
            ), f"{name}: {actual_row[name]!r} is not {value!r}\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def assert_matches_reference_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that `df` matches the named SQL definition in column names, types and values."""
    actual = df.toArrow()
    expected = run_reference_sql(query_name, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
