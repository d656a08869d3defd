"""Definitions of the tables read or written by multiple jobs."""

from newstone.sources.tables import WriteDistribution, TableSpec

_ARTICLE_COLUMNS = (
    "gkgrecordid string, partition_date date, loaded_at timestamp, record_time timestamp, "
    "scope string, outlet string, url string, host string, domain string, title string, "
    "tone double"
)
_REPORT_SETTINGS_COLUMNS = (
    "window_hours int, tone_winsorize int, home_suffix string, fields_searched array<string>, "
    "theme_terms array<string>"
)
_GAUGE_TYPE = "struct<scope:string,gauge:double,n_articles:bigint,n_keywords:bigint,n_keywords_total:bigint>"
_COMPANIES_TYPE = (
    "array<struct<label:string,n_articles:bigint,avg_tone:double,top_domain:string,"
    "n_domains:bigint>>"
)

DICTIONARIES = TableSpec(
    "dictionaries",
    "dictionary string, kind string, ticker string, label string, pattern string, "
    "context_pattern string",
)

ARTICLES = TableSpec(
    "articles",
    f"{_ARTICLE_COLUMNS}, financial boolean, usable boolean, search_text string",
    partition_by=("partition_date",),
    layout=WriteDistribution.AS_IS,
)

HITS = TableSpec(
    "hits",
    f"dictionary string, label string, ticker string, {_ARTICLE_COLUMNS}",
    partition_by=("partition_date",),
    layout=WriteDistribution.AS_IS,
)

OUTLET_LOOKUP = TableSpec(
    "outlet_lookup",
    "domain string, countrycode string, cnt bigint",
    layout=WriteDistribution.AS_IS,
)

SUFFIX_LIST = TableSpec("suffix_list", "suffix string")

OUTBOX = TableSpec(
    "outbox",
    "as_of timestamp, job_type string, run_tag string, n_articles bigint, skipped boolean, "
    "reason string, post_text string",
    partition_by=("run_tag", "job_type"),
    file_format="json",
    layout=WriteDistribution.ONE_FILE_EACH,
)

GAUGE_REPORTS = TableSpec(
    "gauge_reports",
    f"as_of timestamp, run_tag string, {_REPORT_SETTINGS_COLUMNS}, min_articles_total int, "
    f"min_articles_per_keyword int, turkey {_GAUGE_TYPE}, g20 {_GAUGE_TYPE}, "
    "per_keyword array<struct<label:string,scope:string,tone_avg:double,n_articles:bigint>>",
    partition_by=("run_tag",),
    file_format="json",
    layout=WriteDistribution.ONE_FILE_EACH,
)

RANKING_REPORTS = TableSpec(
    "ranking_reports",
    f"as_of timestamp, scope string, direction string, report string, {_REPORT_SETTINGS_COLUMNS}, "
    "min_articles int, total_companies_qualified bigint, total_articles bigint, "
    f"top_n {_COMPANIES_TYPE}, all_companies {_COMPANIES_TYPE}",
    partition_by=("report",),
    file_format="json",
    layout=WriteDistribution.ONE_FILE_EACH,
)
