"""Schemas, locations and readers for the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newstone.functions.text import lowered, null_if_empty
from newstone.operators.runs import Days
from newstone.settings import Settings
from newstone.sources.csv_records import (
    FILE_PATH_COLUMN,
    QUOTE_OPTIONS,
    find_multiline_files,
    read_multiline,
)

# The nine fields of an article record, in the order they appear in a raw feed line.
RECORD_FIELDS = (
    "gkgrecordid",
    "sourcecommonname",
    "documentidentifier",
    "v2themes",
    "v2persons",
    "v2organizations",
    "allnames",
    "extras",
    "v2tone",
)
RECORD_COLUMNS = ", ".join(f"{name} string" for name in RECORD_FIELDS)
COMPANY_COLUMNS = "ticker string, label string, pattern string, needs_context boolean"

SCHEMAS = {
    "news": f"{RECORD_COLUMNS}, partition_date date, loaded_at timestamp",
    "feed_lines": "line_id bigint, loaded_at timestamp, raw_line string",
    "outlets": "domain string, countrycode string, cnt bigint",
    "entities": COMPANY_COLUMNS,
    "other_issuers": COMPANY_COLUMNS,
    "entity_edits": f"edit_id bigint, effective_at timestamp, op string, {COMPANY_COLUMNS}",
    "market_terms": "label string, pattern string",
    "context_terms": "pattern string",
    "watchlist": "ticker string",
    "suffixes": "suffix string",
    "run_schedule": "slot_name string, utc_hour int, job_type string",
    "mention_reviews": "review_id bigint, gkgrecordid string, ticker string, about_company boolean",
    "trades": "ticker string, time timestamp, price double",
}


@dataclass(frozen=True)
class Locations:
    """Input paths and read options for a job. Jobs also accept a plain directory path instead.

    Attributes:
        folder: Directory containing one ``<table>.parquet`` per input.
        tables: Path overrides for inputs stored elsewhere.
        prebuilt: Output directory of the table-building jobs. Articles and hits for days that are
            up to date there are read instead of recomputed.
        settings: Controls how inputs are interpreted and how results are worded.
        news_days: Restricts news to these partition dates to avoid scanning the full history.
        multiline_csv: Whether quoted CSV values contain line breaks. Set it to skip detection.
    """

    folder: str
    tables: Mapping[str, str] = field(default_factory=dict)
    prebuilt: str | None = None
    settings: Settings = Settings()
    news_days: Days | None = None
    multiline_csv: bool | None = None

    def path(self, table: str) -> str:
        return self.tables.get(table) or f"{self.folder.rstrip('/')}/{table}.parquet"


DataDir = str | Locations


def read_input(
    spark: SparkSession, table: str, path: str, multiline_csv: bool | None = None
) -> DataFrame:
    """Read an input with its declared schema: CSV or JSON Lines by extension, else Parquet."""
    if file_format(path) == "csv":
        return read_csv(spark, table, path, multiline_csv)
    return spark.read.schema(SCHEMAS[table]).format(file_format(path)).load(path)


def file_format(path: str) -> str:
    """Infer the file format from the path's extension, ignoring any compression suffix."""
    base_path = path.removesuffix(".gz").removesuffix(".bz2")
    if base_path.endswith(".csv"):
        return "csv"
    return "json" if base_path.endswith((".json", ".jsonl")) else "parquet"


def read_csv(
    spark: SparkSession, table: str, path: str, multiline: bool | None = None
) -> DataFrame:
    """Read CSV columns by header name. Empty values and malformed numbers become null.

    Quoted values can contain line breaks, so a record may span several lines. If ``multiline`` is
    None, one pass detects such files and further passes find their record boundaries, so they can
    still be split across tasks. False assumes there are no multiline records. True reads each file
    once in a single task, which suits many small files.
    """

    def build_reader(use_multiline: bool) -> DataFrameReader:
        options = {"header": True, "enforceSchema": False, **QUOTE_OPTIONS}
        return spark.read.options(**options, multiLine=use_multiline)

    schema = StructType.fromDDL(SCHEMAS[table])
    multiline_files = find_multiline_files(spark, path) if multiline is None else []
    raw_df = build_reader(bool(multiline or multiline_files)).csv(path)
    if multiline_files:
        single_line_df = (
            build_reader(False)
            .csv(path, raw_df.schema)
            .filter(~F.col(FILE_PATH_COLUMN).isin(multiline_files))
        )
        multiline_df = read_multiline(
            spark, path, multiline_files, raw_df.schema, schema.names
        )
        raw_df = multiline_df.union(single_line_df.select(schema.names))
    return raw_df.select(
        [
            null_if_empty(F.col(column.name))
            .try_cast(column.dataType)
            .alias(column.name)
            for column in schema
        ]
    )


def read_suffix_list(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``suffix`` rule per line, lowercased, skipping blank lines and ``//`` comments."""
    rule = F.regexp_replace("value", r"(?U)(?:\A|\s+)//.*|\A\s+|\s+\z", "")
    return (
        spark.read.text(path)
        .select(lowered(rule).alias("suffix"))
        .filter(F.col("suffix") != "")
    )
