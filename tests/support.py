"""Helpers to build small input tables and compare results. All names and texts are fictional."""

import itertools
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from newstone.plain_sql import with_shared_ctes
from newstone.sources.inputs import RECORD_FIELDS, SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

DEFAULT_TABLES = {
    "entities": [
        ("ALPX", "Alpar", r"\balpar\b|\balpx\b", False),
        ("BERX", "Berkan Çelik", r"berkan çelik|berkan celik|\bberx\b", False),
        ("CEVX", "Cevra", r"\bcevra\b", False),
        ("DORX", "Doruk", r"\bdoruk\b|\bdorx\b", True),
        ("EGEX", "Egeş", r"\begeş\b|\beges\b", False),
    ],
    "market_terms": [("index", r"varx.?100"), ("exchange", r"borsa ilvara|\bvarx\b")],
    "context_terms": [(r"\bvarx\b",), (r"\bseans\b",)],
    "watchlist": [("ALPX",), ("BERX",), ("CEVX",)],
    "suffixes": [("example",), ("tr",), ("example.tr",), ("com.example.tr",)],
    "run_schedule": [
        ("early", 7, "gauge"),
        ("home_best", 10, "ranking_tr_positive"),
        ("abroad_worst", 19, "ranking_g20_negative"),
        ("late", 22, "gauge"),
    ],
}

_id_counter = itertools.count(1)


def at(timestamp: str) -> datetime:
    """Parse an ISO timestamp in UTC for comparison with the output of ``rows``."""
    return datetime.fromisoformat(timestamp)


def article(
    names: str = "Alpar",
    tone: float | str | None = 1.0,
    time: str | datetime = "2024-01-02 09:00",
    outlet: str | None = "a.example.tr",
    title: str | None = None,
    **fields,
) -> dict:
    """Build a news row. Defaults to a financial, domestic article that arrived on time."""
    time = at(time) if isinstance(time, str) else time
    return {
        "gkgrecordid": f"{time:%Y%m%d%H%M%S}-{next(_id_counter)}",
        "sourcecommonname": outlet,
        "documentidentifier": f"https://www.{outlet}/n",
        "v2themes": "ECON_RATES,10;",
        "v2persons": None,
        "v2organizations": names,
        "allnames": None,
        "extras": title and f"<PAGE_TITLE>{title}</PAGE_TITLE>",
        "v2tone": None if tone is None else f"{tone},2,3",
        "partition_date": time.date(),
        "loaded_at": time + timedelta(minutes=5),
    } | fields


def make_feed_line(line_id: int, row: dict) -> tuple:
    """Serialize a news row as a raw feed line."""
    return (
        line_id,
        row["loaded_at"],
        "\t".join(row[field] or "" for field in RECORD_FIELDS),
    )


def write_table(path: Path, table_name: str, data: list) -> None:
    """Write tuples or dicts as one Parquet file with an input table's schema."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in data
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_inputs(input_dir: Path, **tables: list) -> str:
    """Write all input tables. Omitted tables use their default rows, if any, or are empty."""
    for name in SCHEMAS:
        write_table(
            input_dir / f"{name}.parquet", name, (DEFAULT_TABLES | tables).get(name, [])
        )
    return str(input_dir)


class SimulatedCrash(Exception):
    """Raised to simulate an abrupt job failure."""


def list_data_files(base_dir: str, table_name: str) -> set[str]:
    """List the data files in a table's partitions. Each write generates new file names."""
    return {str(path) for path in Path(base_dir, table_name).glob("*=*/**/part-*")}


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps converted to naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    records = table.select(columns or table.column_names).to_pylist()
    return sorted((_normalize_value(record) for record in records), key=_sort_key)


def run_sql(input_dir: str, query: str) -> pa.Table:
    """Run a self-contained DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def query_rows(input_dir: str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query that may reference the shared CTEs."""
    return rows(run_sql(input_dir, with_shared_ctes(query)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in itertools.zip_longest(
        sorted(actual, key=_sort_key), expected
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)}, {len(expected)} rows)"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows."""
    assert list(map(_field_signature, actual.schema)) == list(
        map(_field_signature, expected.schema)
    )
    assert_same_rows(rows(actual), rows(expected))


def _field_signature(field: pa.Field) -> tuple:
    dtype = field.type.value_type if pa.types.is_list(field.type) else field.type
    if pa.types.is_struct(dtype):
        return field.name, [_field_signature(child) for child in dtype]
    return field.name, "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, round(value, 7)
    return (0, 0) if value is None else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
