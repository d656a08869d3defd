"""Command-line interface: each job is a subcommand whose keyword-only parameters are options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from newstone.corpus import Corpus
from newstone.operators.runs import Days
from newstone.session import build_session
from newstone.settings import DEFAULT_FIRST_FORECAST, DEFAULT_TRAINING_END, Settings
from newstone.sources.inputs import SCHEMAS, Locations
from newstone.streaming.arrivals import (
    MAX_BATCH_BYTES,
    read_input_stream,
    monitor_query,
)

JOB_PACKAGES = (
    "newstone.plans",
    "newstone.analytics",
    "newstone.models",
    "newstone.streaming",
)
# Maps the name of a streaming job's first parameter to the input table it reads.
STREAMED_TABLES = {"news": "news", "lines": "feed_lines"}


def batch_jobs() -> dict[str, Callable]:
    """Return the batch jobs by name. Each takes ``(spark, data_dir)`` and returns a DataFrame."""
    return _discover_jobs(lambda names: names[:2] == ["spark", "data_dir"])


def streaming_jobs() -> dict[str, Callable]:
    """Return the streaming jobs by name. Each takes a stream and runs until stopped."""
    return _discover_jobs(
        lambda names: names[1:3] == ["corpus", "folder"] and names[0] in STREAMED_TABLES
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Batch results are written if ``--save`` is given and printed otherwise."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    data_dir, tables, prebuilt, settings = map(
        options.pop, ("data", "table", "prebuilt", "settings")
    )
    read_options = {name: options.pop(name) for name in ("news_days", "multiline_csv")}
    locations = Locations(data_dir, dict(tables), prebuilt, settings, **read_options)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("newstone").setLevel(logging.INFO)
    spark = build_session(master)

    if "inbox" in options:
        table = STREAMED_TABLES[next(iter(inspect.signature(job).parameters))]
        stream_df = read_input_stream(
            spark, options.pop("inbox"), table, options.pop("batch_bytes")
        )
        monitor_query(job(stream_df, Corpus(spark, locations), **options))
        return
    output_path = options.pop("save")
    n_rows = options.pop("show")
    result_df = job(spark, locations, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(n_rows, truncate=False)


def _discover_jobs(
    matches_signature: Callable[[list[str]], bool],
) -> dict[str, Callable]:
    jobs = {}
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, job in inspect.getmembers(module, inspect.isfunction):
                is_candidate = (
                    job.__module__ == module.__name__ and not name.startswith("_")
                )
                if is_candidate and matches_signature(
                    list(inspect.signature(job).parameters)
                ):
                    jobs[name] = job
    return jobs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "newstone", description="News-tone analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in batch_jobs().values():
        command = _add_command(subparsers.add_parser, job)
        command.add_argument(
            "--save", metavar="PATH", help="write the result as new Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    for job in streaming_jobs().values():
        command = _add_command(subparsers.add_parser, job)
        command.add_argument(
            "--inbox", required=True, help="the folder in which deliveries land"
        )
        command.add_argument("--output-dir", required=True, dest="folder")
        command.add_argument(
            "--batch-bytes",
            type=int,
            default=MAX_BATCH_BYTES,
            help="the most that a batch reads",
        )
    return parser


def _add_command(add_parser: Callable, job: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    command = add_parser(job.__name__, help=summary, description=description)
    command.set_defaults(job=job)
    command.add_argument("--data", required=True, help="the folder of the input tables")
    command.add_argument(
        "--table",
        action="append",
        default=[],
        type=_table_path,
        metavar="NAME=PATH",
        help="an input that lies elsewhere, as Parquet, .csv or .jsonl",
    )
    command.add_argument(
        "--prebuilt", help="a folder of stored dictionaries, articles or hits"
    )
    command.add_argument(
        "--settings",
        type=_settings_file,
        default=Settings(),
        metavar="FILE",
        help="a JSON object that replaces default thresholds, terms or wording",
    )
    command.add_argument(
        "--news-days",
        type=_days,
        metavar="FIRST..LAST",
        help="read only these days of news",
    )
    command.add_argument(
        "--multiline-csv",
        action=argparse.BooleanOptionalAction,
        help="whether quoted CSV values hold line breaks; by default each file is examined",
    )
    command.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            required = parameter.default is parameter.empty or _requires_explicit_time(
                job, parameter
            )
            command.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=parameter.default,
                help=None if required else "default: %(default)s",
                **_argparse_kwargs(parameter.annotation),
            )
    return command


def _requires_explicit_time(job: Callable, parameter: inspect.Parameter) -> bool:
    """Return whether the option defaults to a hard-coded date suitable only for trial runs."""
    is_single_run = "run" in job.__name__.split("_") and parameter.name == "as_of"
    return is_single_run or parameter.default in (
        DEFAULT_TRAINING_END,
        DEFAULT_FIRST_FORECAST,
    )


def _argparse_kwargs(annotation: type) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(annotation, types.UnionType):
        return _argparse_kwargs(typing.get_args(annotation)[0])
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "+", **_argparse_kwargs(typing.get_args(annotation)[0])}
    if annotation is bool:
        return {"action": "store_true"}
    parsers = {datetime: _instant, date: date.fromisoformat, Days: _days}
    return {"type": parsers.get(annotation, annotation)}


def _instant(text: str) -> datetime:
    timestamp = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _days(text: str) -> Days:
    first, _, last = text.partition("..")
    return Days(date.fromisoformat(first), date.fromisoformat(last or first))


def _settings_file(path: str) -> Settings:
    return Settings.from_json(Path(path).read_text(encoding="utf-8"))


def _table_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with a name among {sorted(SCHEMAS)}"
        )
    return name, path
