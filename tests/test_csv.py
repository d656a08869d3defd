"""Tests that CSV files are split across tasks and yield the same rows for any split boundaries."""

import bz2
import csv
import gzip
import io
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from newstone import cli
from newstone.sources.inputs import read_input
from tests.support import rows

SINGLE_LINE_ROWS = [(f'site{i}, "{i}".example', "DE", i) for i in range(3000)]
MULTILINE_ROWS = [(f'a\n{i},"b"\n,US,1', "FR", i) for i in range(3000)]


def write_csv_files(base_dir: str, **files: list[tuple]) -> str:
    path = Path(base_dir, "outlets.csv")
    path.mkdir(parents=True)
    for name, records in files.items():
        with open(path / f"{name} 100%.csv", "w", newline="") as file:
            csv.writer(file).writerows([("domain", "countrycode", "cnt"), *records])
    return str(path)


def with_small_splits(spark, max_partition_bytes: int = 16_384):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 29)
    return session


def count_tasks_per_country(outlets_df) -> dict[str, int]:
    partitions_df = outlets_df.select("countrycode", F.spark_partition_id()).distinct()
    return dict(partitions_df.groupBy("countrycode").count().collect())


@pytest.mark.parametrize("multiline", [None, False])
def test_large_file_of_single_line_records_is_split_across_tasks(
    spark, output_dir, multiline
):
    path = write_csv_files(output_dir, plain=SINGLE_LINE_ROWS)
    outlets_df = read_input(with_small_splits(spark), "outlets", path, multiline)
    assert (
        rows(outlets_df) == sorted(SINGLE_LINE_ROWS)
        and count_tasks_per_country(outlets_df)["DE"] > 5
    )


@pytest.mark.parametrize("multiline", [None, True])
def test_file_with_quoted_newlines_is_split_unless_multiline_is_set(
    spark, output_dir, multiline
):
    path = write_csv_files(output_dir, plain=SINGLE_LINE_ROWS, broken=MULTILINE_ROWS)
    outlets_df = read_input(with_small_splits(spark), "outlets", path, multiline)
    task_counts = count_tasks_per_country(outlets_df)
    assert rows(outlets_df) == sorted(SINGLE_LINE_ROWS + MULTILINE_ROWS)
    assert all(
        n_tasks == 1 if multiline else n_tasks > 5 for n_tasks in task_counts.values()
    ), task_counts


def tangled(seed: int, line_break: str) -> str:
    """Generate CSV text with stray quotes, blank lines, duplicates and values spanning splits."""
    rng = random.Random(seed)

    def make_field() -> str:
        size = rng.choices([0, 1, 3, 8, 400], [10, 10, 10, 10, 1])[0]
        quoted = "".join(
            rng.choices(["a", "ş", ",", '""', "\n", "\r\n", "\r", "\\"], k=size)
        )
        return rng.choice([f'"{quoted}"', f'"{quoted}"', 'a 5" disk', "plain", ""])

    lines = [
        f"{i % 7},{make_field()},{make_field()},{make_field()}" for i in range(120)
    ]
    lines += [""] * 10 + lines[:10]
    rng.shuffle(lines)
    return line_break.join(["cnt,Domain,a note,countrycode", *lines])


def reference_parse_csv(content: str) -> Counter:
    _, *records = filter(None, csv.reader(io.StringIO(content, newline="")))
    return Counter(
        (domain or None, code or None, int(n)) for n, domain, _, code in records
    )


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize("split_bytes", [307, 1 << 20])
def test_rows_match_sequential_reader_for_any_split_size(
    spark, output_dir, line_break, split_bytes
):
    path = write_csv_files(output_dir)
    first = tangled(1, line_break)
    second = tangled(2, line_break)
    Path(path, "first.csv").write_bytes(first.encode())
    Path(path, "second.csv.gz").write_bytes(
        gzip.compress((second + line_break).encode())
    )
    outlets_df = read_input(with_small_splits(spark, split_bytes), "outlets", path)
    assert Counter(map(tuple, outlets_df.collect())) == reference_parse_csv(
        first
    ) + reference_parse_csv(second)


def test_unclosed_quote_does_not_affect_other_files(spark, output_dir):
    path = write_csv_files(output_dir, broken=MULTILINE_ROWS[:2])
    Path(path, "cut.csv").write_text('domain,countrycode,cnt\na,DE,1\n"b,DE,2\nc,DE,3')
    expected = [*MULTILINE_ROWS[:2], ("a", "DE", 1), ("b,DE,2\nc,DE,3", None, None)]
    assert rows(read_input(spark, "outlets", path)) == sorted(expected)


def test_multiline_files_with_mismatched_headers_raise(spark, output_dir):
    path = write_csv_files(output_dir, broken=MULTILINE_ROWS[:2])
    Path(path, "swapped.csv").write_text('countrycode,domain,cnt\nDE,"a\nb",1\n')
    with pytest.raises(Exception, match="Unexpected CSV header"):
        read_input(spark, "outlets", path).collect()


def test_quote_inside_unquoted_field_is_literal(spark, output_dir):
    path = Path(write_csv_files(output_dir), "inches.csv")
    path.write_text("domain,countrycode,cnt\n" + 'the 5" disk,DE,1\n' * 9000)
    outlets_df = read_input(with_small_splits(spark), "outlets", str(path))
    assert (
        set(rows(outlets_df)) == {('the 5" disk', "DE", 1)}
        and count_tasks_per_country(outlets_df)["DE"] > 5
    )


def test_cli_reads_compressed_file_with_multiline_option(spark, inputs, tmp_path):
    csv_path = tmp_path / "outlets.csv.bz2"
    save_path = str(tmp_path / "saved")
    csv_path.write_bytes(bz2.compress(b'domain,countrycode,cnt\n"a\nb",DE,3\n'))
    args = ["--data", inputs(), "--table", f"outlets={csv_path}", "--save", save_path]
    cli.main(["outlet_lookup_refresh", *args, "--multiline-csv"])
    assert rows(spark.read.parquet(save_path)) == [("a\nb", "DE", 3)]
