"""Publish multiple editions in one job, each with its own companies, market, limits and wording."""

import json
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone
from functools import partial, reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.numbers import mean_tone
from newstone.operators.dictionaries import both_dictionaries
from newstone.operators.gauge import with_display_columns, gauges
from newstone.operators.posts import build_gauge_posts, build_ranking_posts
from newstone.operators.ranking import build_published_rankings
from newstone.operators.runs import GAUGE_JOB, JOB_RESULTS, Days
from newstone.plans.outbox import aggregate_run_tones
from newstone.session import run_concurrently, materialize, resolve_output_folder
from newstone.settings import DOMESTIC_SCOPE, Settings, Wording, resolve_run_time
from newstone.sources.catalog import OUTBOX
from newstone.sources.inputs import DataDir
from newstone.sources.tables import TableSpec

EDITION_POSTS = TableSpec(
    "edition_posts", f"{OUTBOX.schema}, edition string", ("edition", "run_tag"), "json"
)
EDITION_REPORTS = TableSpec(
    "edition_reports",
    "as_of timestamp, settings string, results array<struct<scope:string,product:string,rank:int,"
    "label:string,n_articles:bigint,tone:double>>, edition string, run_tag string",
    ("edition", "run_tag"),
    "json",
)
_RESULT_COLUMNS = ("scope", "product", "rank", "label", "n_articles", "tone")


@dataclass(frozen=True)
class Edition:
    """Configuration for one publication: name, input table of companies to rank, and settings."""

    name: str
    companies: str = "entities"
    settings: Settings = Settings()


# Default run time and editions, used when no editions file is given.
EXAMPLE_AS_OF = datetime(2024, 1, 3, 9, 30, tzinfo=timezone.utc)
EXAMPLE_EDITIONS = (
    Edition("index"),
    Edition(
        "wider",
        "other_issuers",
        Settings(
            home_suffix=".example",
            theme_terms=("econ_", "fin_", "bus_"),
            tone_limit=10,
            window_hours=72,
            min_keyword_articles=5,
            min_company_articles=3,
            min_ranked_companies=2,
            ranking_length=5,
            wording=Wording(
                gauge_title="Geniş Piyasa Haber Duygu Göstergesi\n%s UTC\n\n",
                ranking_title="Geniş Piyasa En %s Haberler (%s)\n%s UTC ({hours}sa)\n\n",
                footer="Yatırım tavsiyesi değildir.\n#Wider",
            ),
        ),
    ),
)


def read_editions(path: str) -> list[Edition]:
    """Read a JSON array of editions, each with ``name`` and optional ``companies``/``settings``."""
    return [
        Edition(
            **entry
            | {"settings": Settings.from_json(json.dumps(entry.get("settings", {})))}
        )
        for entry in json.loads(Path(path).read_text(encoding="utf-8"))
    ]


def edition_publishing(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    editions_file: str | None = None,
    as_of: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the gauges and all four rankings of each edition for ``as_of`` (default: now).

    Each edition's report (including its settings), posts and skip records are partitioned by
    edition and run time, so a rerun overwrites only those partitions. Returns the gauges and ranks
    with their post text. Without ``editions_file``, two example editions are published. ``as_of``
    then defaults to a fixed timestamp, but is required if ``output_dir`` is set.
    """
    editions = read_editions(editions_file) if editions_file else EXAMPLE_EDITIONS
    if not editions or len({edition.name for edition in editions}) < len(editions):
        raise ValueError(
            "There must be at least one edition, and no two with the same name"
        )
    if editions_file and as_of is None:
        as_of = datetime.now(timezone.utc)
    as_of = resolve_run_time(as_of, output_dir, EXAMPLE_AS_OF)
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    edition_posts = run_concurrently(
        spark,
        *[
            partial(_build_edition_posts, corpus, edition, as_of)
            for edition in editions
        ],
    )
    posts = materialize(reduce(lambda acc, df: acc.union(df), edition_posts))
    results = F.sort_array(F.flatten(F.collect_list("results"))).alias("results")
    reports = posts.groupBy("edition", "run_tag", "as_of", "settings").agg(results)
    run_concurrently(
        spark,
        lambda: EDITION_POSTS.at(spark, folder).replace_partitions(posts),
        lambda: EDITION_REPORTS.at(spark, folder).replace_partitions(reports),
    )
    return posts.select("edition", F.inline("results"), "post_text")


def _build_edition_posts(
    inputs: Corpus, edition: Edition, as_of: datetime
) -> DataFrame:
    """Build an edition's five outbox records, each with the ``results`` it publishes."""
    settings = edition.settings
    corpus = Corpus(inputs.spark, replace(inputs.locations, settings=settings))
    corpus = corpus.within(Days.touched_by(as_of, settings.window_hours))
    run = corpus.run_at(as_of, *JOB_RESULTS)
    is_gauge = F.col("job_type") == GAUGE_JOB
    companies = corpus.dictionary_of(corpus.table(edition.companies))
    hits = corpus.hits_of(both_dictionaries(corpus.keywords, companies))
    tones = materialize(aggregate_run_tones(hits, run))
    due_runs = run.grid(corpus.spark)
    scope = F.when(F.col("scope") == DOMESTIC_SCOPE, "home").otherwise("abroad")

    def build_result_struct(*values: Column) -> Column:
        return F.struct(
            *[
                value.alias(name)
                for value, name in zip((scope, *values), _RESULT_COLUMNS)
            ]
        )

    gauge_results = gauges(
        tones.filter(is_gauge),
        due_runs.filter(is_gauge),
        min_articles=settings.min_keyword_articles,
    )
    null_label = F.lit(None).cast("string")
    gauge_struct = build_result_struct(
        F.lit(GAUGE_JOB), F.lit(0), null_label, F.col("n_articles"), F.col("gauge")
    )
    formatted_gauges = with_display_columns(
        gauge_results, settings.min_gauge_articles, settings.wording
    )
    gauge_posts = build_gauge_posts(formatted_gauges, settings).join(
        gauge_results.groupBy("as_of").agg(
            F.collect_list(gauge_struct).alias("results")
        ),
        "as_of",
    )

    stats = tones.filter(~is_gauge).withColumn("avg_tone", mean_tone())
    ranking_structs = F.transform(
        "top_n",
        lambda company, index: build_result_struct(
            F.col("direction"),
            index + 1,
            company["label"],
            company["n_articles"],
            company["avg_tone"],
        ),
    )
    rankings = build_published_rankings(stats, due_runs.filter(~is_gauge), settings)
    ranking_posts = build_ranking_posts(rankings, settings).withColumn(
        "results", ranking_structs
    )
    edition_json = json.dumps(asdict(edition), ensure_ascii=False)
    return gauge_posts.union(ranking_posts.select(gauge_posts.columns)).withColumns(
        {"edition": F.lit(edition.name), "settings": F.lit(edition_json)}
    )
