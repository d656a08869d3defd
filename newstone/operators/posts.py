"""Format post text and build outbox records. This module does not publish anything."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newstone.functions.display import run_tag, signed
from newstone.operators.runs import GAUGE_JOB
from newstone.settings import (
    DOMESTIC_SCOPE,
    HOURS_PLACEHOLDER,
    POSITIVE,
    SCOPES,
    TURKISH_TEMPLATES,
    Settings,
    Wording,
)

_ELLIPSIS = "..."


def build_gauge_posts(
    display_gauges: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Build one outbox record per gauge run from its display values. Gauges are never skipped."""
    templates = settings.wording.for_window(settings.window_hours)
    line = F.format_string(
        templates.gauge_line,
        _scope_name(templates),
        F.coalesce(signed(F.col("gauge")), F.lit(templates.no_value)),
        "band",
        F.format_number("n_articles", 0),
    )
    text = F.concat(
        F.format_string(
            templates.gauge_title, F.date_format("as_of", templates.time_format)
        ),
        *[F.max(F.when(F.col("scope") == scope, line)) for scope in SCOPES],
        F.lit(templates.footer),
    )
    return display_gauges.groupBy("as_of").agg(
        F.lit(GAUGE_JOB).alias("job_type"),
        run_tag(),
        F.sum("n_articles").alias("n_articles"),
        F.lit(False).alias("skipped"),
        F.lit(None).cast("string").alias("reason"),
        text.alias("post_text"),
    )


def build_ranking_posts(
    run_rankings: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Build one outbox record per ranking run, with a ``headline``. Skipped runs have null text."""
    templates = settings.wording.for_window(settings.window_hours)
    top_company = F.get("top_n", 0)
    headline = F.format_string(
        templates.headline,
        top_company["label"],
        _direction_name(templates),
        signed(top_company["avg_tone"]),
        "total_companies_qualified",
    )
    is_publishable = ~F.col("skipped")
    return run_rankings.select(
        "as_of",
        ranking_job_type(),
        run_tag(),
        F.col("total_articles").alias("n_articles"),
        "skipped",
        "reason",
        F.when(is_publishable, _ranking_text(templates)).alias("post_text"),
        F.when(is_publishable, headline).alias("headline"),
        "scope",
        "direction",
        "top_n",
    )


def build_thread_posts(
    threads: DataFrame, templates: Wording = TURKISH_TEMPLATES
) -> DataFrame:
    """Build one outbox record per post in each ``thread``.

    Company lines are packed greedily into posts in order, and a line is truncated only if it does
    not fit in a post by itself. Each record holds its own ``companies`` and its parent post's ID
    in ``reply_to``. A thread with no companies yields a single skipped record.
    """
    lines = F.col("lines")
    starts = F.col("firsts")
    post_no = F.col("post_no")

    def get_capacity(number: Column) -> Column:
        return templates.max_post_length - F.length(
            F.concat(*_recap_header_and_footer(number, templates))
        )

    def build_post(start: Column, index: Column) -> Column:
        number = index + 1
        n_lines = F.coalesce(F.get(starts, number), F.size(lines) + 1) - start
        title, footer = _recap_header_and_footer(number, templates)
        body = _truncate(
            get_capacity(number), F.array_join(F.slice(lines, start, n_lines), "\n")
        )
        return F.struct(
            number.alias("post_no"),
            F.concat(title, body, footer).alias("post_text"),
            F.slice("companies", start, n_lines).alias("companies"),
        )

    return (
        threads.withColumn(
            "lines", F.transform("companies", lambda c: _recap_line(c, templates))
        )
        .withColumn("firsts", _post_start_positions(lines, get_capacity))
        .select(
            *threads.drop("companies").columns,
            F.inline_outer(F.transform(starts, build_post)),
        )
        .withColumns(
            {
                "post_id": F.when(post_no >= 1, F.concat_ws("_", "thread", post_no)),
                "reply_to": F.when(
                    post_no > 1, F.concat_ws("_", "thread", post_no - 1)
                ),
                "skipped": post_no.isNull(),
                "reason": F.when(post_no.isNull(), "No company qualified"),
            }
        )
    )


def ranking_job_type() -> Column:
    """Derive the job type from a ranking's ``scope`` and ``direction``."""
    return F.concat_ws("_", F.lit("ranking"), F.lower("scope"), "direction").alias(
        "job_type"
    )


def filter_publishable(outbox: DataFrame) -> DataFrame:
    """Return the outbox records with non-empty post text."""
    return outbox.filter(F.col("post_text") != "")


def _ranking_text(templates: Wording) -> Column:
    """Format the title, ranking lines and footer, omitting lines from the first overflow onward."""

    def format_line(company: Column, index: Column) -> Column:
        tone = signed(company["avg_tone"])
        return F.format_string(
            templates.ranking_line,
            index + 1,
            company["label"],
            tone,
            company["n_articles"],
        )

    def make_state(text: Column, can_append: Column) -> Column:
        return F.struct(text.alias("text"), can_append.alias("open"))

    def append_line(acc: Column, line: Column) -> Column:
        appended = F.concat(acc["text"], line)
        fits = acc["open"] & (F.length(appended) <= templates.max_body_length)
        return make_state(F.when(fits, appended).otherwise(acc["text"]), fits)

    title = F.format_string(
        templates.ranking_title,
        F.initcap(_direction_name(templates)),
        _scope_name(templates),
        F.date_format("as_of", templates.time_format),
    )
    body = F.aggregate(
        F.transform("top_n", format_line), make_state(title, F.lit(True)), append_line
    )["text"]
    return _truncate(
        F.lit(templates.max_post_length), F.concat(body, F.lit("\n" + templates.footer))
    )


def _recap_line(company: Column, templates: Wording) -> Column:
    values = (
        company["rank"],
        company["label"],
        signed(company["avg_tone"]),
        company["n_articles"],
    )
    prev_tone = signed(company["previous_tone"])
    comparison = F.when(
        prev_tone.isNotNull(), F.format_string(templates.recap_previous, prev_tone)
    )
    return F.concat_ws("", F.format_string(templates.recap_line, *values), comparison)


def _recap_header_and_footer(post_no: Column, templates: Wording) -> list[Column]:
    """Return the header and footer for a post in a thread."""
    scope = _scope_name(templates)
    time = F.date_format("as_of", templates.time_format)
    title = F.when(post_no == 1, F.format_string(templates.recap_title, scope, time))
    title = title.otherwise(
        F.format_string(templates.recap_reply_title, scope, post_no)
    )
    footer = F.when(post_no == 1, templates.recap_footer).otherwise("")
    hours = F.col("window_hours").cast("string")
    return [
        F.replace(part, F.lit(HOURS_PLACEHOLDER), hours) for part in (title, footer)
    ]


def _post_start_positions(
    lines: Column, get_capacity: Callable[[Column], Column]
) -> Column:
    """Pack lines greedily into posts and return the 1-based index of each post's first line."""

    def make_state(starts: Column, n_lines: Column, remaining: Column) -> Column:
        return F.struct(
            starts.alias("firsts"), n_lines.alias("n_placed"), remaining.alias("left")
        )

    def pack_line(acc: Column, line: Column) -> Column:
        starts = acc["firsts"]
        line_no = acc["n_placed"] + 1
        length = F.length(line)
        same_post = make_state(starts, line_no, acc["left"] - 1 - length)
        new_post = make_state(
            F.array_append(starts, line_no),
            line_no,
            get_capacity(F.size(starts) + 1) - length,
        )
        return F.when(length < acc["left"], same_post).otherwise(new_post)

    initial_state = make_state(F.array().cast("array<int>"), F.lit(0), F.lit(0))
    return F.aggregate(lines, initial_state, pack_line)["firsts"]


def _truncate(max_length: Column, text: Column) -> Column:
    truncated = F.concat(F.left(text, max_length - len(_ELLIPSIS)), F.lit(_ELLIPSIS))
    return F.when(F.length(text) > max_length, truncated).otherwise(text)


def _scope_name(templates: Wording) -> Column:
    return F.when(F.col("scope") == DOMESTIC_SCOPE, templates.home).otherwise(
        templates.abroad
    )


def _direction_name(templates: Wording) -> Column:
    return F.when(F.col("direction") == POSITIVE, templates.positive).otherwise(
        templates.negative
    )
