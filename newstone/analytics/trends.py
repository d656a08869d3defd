"""Company tone time series, cube aggregations and peer comparisons.

Hits are pre-aggregated by day or hour to keep window partitions small.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.arrays import prefix_scan
from newstone.functions.numbers import (
    to_exact_decimal,
    mean_tone,
    pooled_sums,
    tone_sums,
    varies,
)
from newstone.functions.records import record_day, record_hour
from newstone.functions.text import list_names
from newstone.operators.groups import (
    top_n_per_group,
    weighted_median_bounds,
    island_id,
    add_empty_groups,
)
from newstone.operators.ranking import (
    company_stats,
    company_tones,
    domain_tones,
    has_min_articles,
)
from newstone.operators.runs import HOUR, add_hours
from newstone.session import materialize
from newstone.settings import DOMESTIC_SCOPE, SCOPES
from newstone.sources.inputs import DataDir

WEEK_DAYS = 7
MIN_BASELINE_DAYS = 3
DAILY_DECAY = 0.5

# Placeholder value for a rolled-up cube dimension.
ALL = "ALL"
# The bit that each dimension sets in ``grain`` when it is rolled up.
GRAIN_BITS = {"record_day": 4, "scope": 2, "label": 1}
CELL_KEY = ["grain", *GRAIN_BITS]

SIMILARITY_DECIMALS = 9


def whole_market_tone(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the daily tone and domain count for every listed company, in the index or not."""
    corpus = Corpus(spark, data_dir)
    members = corpus.table("entities")
    non_members = corpus.table("other_issuers").join(members, "ticker", "left_anti")
    issuers = members.withColumn("in_index", F.lit(True)).unionByName(
        non_members.withColumn("in_index", F.lit(False))
    )
    hits = corpus.with_domain(corpus.hits_of(corpus.dictionary_of(issuers)))
    keys = ["record_day", "scope", "ticker", "in_index"]
    return company_stats(
        domain_tones(hits.select("*", record_day()), keys), keys
    ).select(
        "record_day",
        "scope",
        "ticker",
        "label",
        "in_index",
        "n_articles",
        "avg_tone",
        "n_domains",
    )


def company_daily_trend(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build a gap-free daily series of each company's volume and tone, with two smoothed tones.

    ``tone_7d`` is the mean over a rolling week of hits. ``tone_decayed`` is an exponentially
    weighted mean with a one-day half-life, so it carries forward on days without news.
    """
    corpus = Corpus(spark, data_dir)
    keys = ["label", "scope", "record_day"]
    hits = corpus.company_hits().select("label", "scope", record_day(), "tone")
    calendar = corpus.table("entities").withColumn("record_day", corpus.days.each())
    calendar = calendar.withColumn("scope", F.explode(F.lit(list(SCOPES))))
    daily = (
        add_empty_groups(
            hits.filter(corpus.days.holds(F.col("record_day"))), calendar, keys
        )
        .groupBy(*keys)
        .agg(*tone_sums(), F.unix_date("record_day").alias("day"))
    )
    days = F.sort_array(
        F.collect_list(F.struct("day", "record_day", "n_articles", "tone_sum"))
    )
    series = daily.groupBy("label", "scope").agg(days.alias("days"))
    week_window = (
        Window.partitionBy("label", "scope")
        .orderBy("day")
        .rangeBetween(1 - WEEK_DAYS, 0)
    )
    n_week = F.sum("n_articles").over(week_window)
    return series.select(
        "label", "scope", F.inline(_with_decayed_tone(F.col("days")))
    ).select(
        *keys,
        "n_articles",
        mean_tone().alias("avg_tone"),
        n_week.alias("n_7d"),
        F.try_divide(F.sum("tone_sum").over(week_window), n_week).alias("tone_7d"),
        "tone_decayed",
    )


def _with_decayed_tone(days: Column) -> Column:
    """Add the running exponentially weighted mean tone to each day in an ascending array.

    The scan state for a range of days holds its mean and its weight as of its last day with hits.
    This preserves the mean across long gaps in the news, where the weight would underflow to zero.
    """

    def build_state(day: Column, weight: Column, mean: Column) -> Column:
        return F.struct(day.alias("day"), weight.alias("weight"), mean.alias("mean"))

    def init_state(day: Column) -> Column:
        weight = day["n_articles"].cast("double")
        return F.when(
            weight > 0, build_state(day["day"], weight, day["tone_sum"] / weight)
        )

    def merge_states(earlier: Column, later: Column) -> Column:
        decayed_weight = earlier["weight"] * F.pow(
            DAILY_DECAY, later["day"] - earlier["day"]
        )
        weight = decayed_weight + later["weight"]
        mean = (
            earlier["mean"] * decayed_weight + later["mean"] * later["weight"]
        ) / weight
        return F.coalesce(
            F.when(weight > 0, build_state(later["day"], weight, mean)), later, earlier
        )

    means = prefix_scan(F.transform(days, init_state), merge_states)["mean"]
    return F.zip_with(
        days, means, lambda day, mean: day.withField("tone_decayed", mean)
    )


def tone_anomalies(
    spark: SparkSession, data_dir: DataDir, *, min_z: float = 2.0
) -> DataFrame:
    """Compute each company's daily tone z-score against its previous week and flag anomalies.

    Days with a single hit are excluded, and a day needs at least three baseline days to be scored.
    """
    daily = company_tones(
        Corpus(spark, data_dir).company_hits(), [record_day()]
    ).filter(has_min_articles())
    company_window = Window.partitionBy("label").orderBy(F.unix_date("record_day"))
    prior_week = company_window.rangeBetween(-WEEK_DAYS, -1)
    tone = F.col("avg_tone")
    mean = F.avg(tone).over(prior_week)
    stddev = F.stddev_samp(tone).over(prior_week)
    z_score = F.when(
        F.min(tone).over(prior_week) < F.max(tone).over(prior_week),
        F.try_divide(tone - mean, stddev),
    )
    return daily.select(
        "label",
        "record_day",
        "n_articles",
        tone,
        F.count(tone).over(prior_week).alias("n_baseline"),
        mean.alias("baseline_mean"),
        stddev.alias("baseline_sd"),
        z_score.alias("z_score"),
        F.coalesce(F.abs(z_score) >= min_z, F.lit(False)).alias("anomalous"),
    ).filter(F.col("n_baseline") >= MIN_BASELINE_DAYS)


def news_bursts(
    spark: SparkSession, data_dir: DataDir, *, min_articles: int = 3, factor: int = 3
) -> DataFrame:
    """Find consecutive hours where a company has at least ``factor`` times its usual hit share."""
    hits = Corpus(spark, data_dir).company_hits()
    hourly = materialize(hits.groupBy("label", record_hour()).agg(*tone_sums()))
    n_articles = F.col("n_articles")
    n_total = hourly.agg(F.sum(n_articles)).scalar()
    n_label = F.sum(n_articles).over(Window.partitionBy("label"))
    n_hour = F.sum(n_articles).over(Window.partitionBy("record_hour"))
    is_burst = to_exact_decimal(n_articles) * to_exact_decimal(
        n_total
    ) >= to_exact_decimal(factor * F.col("n_label")) * to_exact_decimal("n_hour")
    return (
        hourly.withColumn("n_hour", n_hour)
        .withColumn("n_label", n_label)
        .filter((n_articles >= min_articles) & is_burst)
        .withColumn(
            "burst", island_id(F.floor(F.unix_seconds("record_hour") / HOUR), ["label"])
        )
        .groupBy("label", "burst")
        .agg(
            F.min("record_hour").alias("burst_start"),
            add_hours(F.max("record_hour"), 1).alias("burst_end"),
            F.min_by("record_hour", F.struct(-n_articles, "record_hour")).alias(
                "peak_hour"
            ),
            *pooled_sums(),
        )
        .withColumn("avg_tone", mean_tone())
        .drop("burst", "tone_sum")
    )


def home_abroad_gap(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each company's domestic and foreign tone, with Welch's t-statistic for the gap."""
    scope_stats = (
        Corpus(spark, data_dir)
        .company_hits()
        .groupBy("label", "scope")
        .agg(
            F.count("*").alias("n_articles"),
            F.avg("tone").alias("avg_tone"),
            (F.var_samp("tone") / F.count("*")).alias("squared_error"),
            varies("tone").alias("varies"),
        )
        .filter(has_min_articles())
    )
    is_domestic = F.col("scope") == DOMESTIC_SCOPE

    def get_measure(scope_filter: Column, measure: str) -> Column:
        return F.max(F.when(scope_filter, F.col(measure)))

    gap = get_measure(is_domestic, "avg_tone") - get_measure(~is_domestic, "avg_tone")
    t_value = F.when(
        F.bool_or("varies"), F.try_divide(gap, F.sqrt(F.sum("squared_error")))
    )
    return (
        scope_stats.groupBy("label")
        .agg(
            get_measure(is_domestic, "n_articles").alias("n_tr"),
            get_measure(~is_domestic, "n_articles").alias("n_g20"),
            get_measure(is_domestic, "avg_tone").alias("tone_tr"),
            get_measure(~is_domestic, "avg_tone").alias("tone_g20"),
            gap.alias("gap"),
            t_value.alias("t_value"),
        )
        .dropna(subset="gap")
    )


def tone_cube(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate company hits for every combination of day, scope and company.

    Distinct counts and medians are exact. Neither collects a cell's values into a single
    partition, even for the grand total.
    """
    corpus = Corpus(spark, data_dir)
    day = F.date_format("record_time", "yyyy-MM-dd").alias("record_day")
    hits = materialize(
        corpus.with_domain(corpus.company_hits()).select(
            day, "scope", "label", "gkgrecordid", "domain", "tone"
        )
    )
    sums = [*pooled_sums(), F.sum("n_negative").alias("n_negative")]
    domain_stats = hits.groupBy(*GRAIN_BITS, "domain").agg(
        *tone_sums(), F.count_if(F.col("tone") < 0).alias("n_negative")
    )
    tone_counts = (
        hits.groupBy(*GRAIN_BITS, "tone").count().toDF(*GRAIN_BITS, "value", "weight")
    )
    # Union the three kinds of measure and aggregate them together to avoid joins.
    return (
        _explode_to_cells(domain_stats)
        .groupBy(*CELL_KEY, "domain")
        .agg(*sums)
        .unionByName(_explode_records_to_cells(hits), allowMissingColumns=True)
        .unionByName(
            weighted_median_bounds(_explode_to_cells(tone_counts), CELL_KEY),
            allowMissingColumns=True,
        )
        .groupBy(*CELL_KEY)
        .agg(
            F.sum("n_articles").alias("n_articles"),
            F.sum("n_negative").alias("n_negative"),
            F.count("gkgrecordid").alias("n_records"),
            F.count("domain").alias("n_domains"),
            (F.sum("tone_sum") / F.sum("n_articles")).alias("avg_tone"),
            F.max((F.col("lower_middle") + F.col("upper_middle")) / 2).alias(
                "median_tone"
            ),
        )
    )


def _explode_records_to_cells(hits: DataFrame) -> DataFrame:
    """Return one row per record and cube cell, shuffling each ID once instead of once per cell."""
    dim_values = F.collect_set(F.struct(*GRAIN_BITS))
    cells = F.array_distinct(F.flatten(F.transform(dim_values, _cube_cell_keys)))
    records = hits.groupBy("gkgrecordid").agg(cells.alias("cells"))
    return records.select("gkgrecordid", F.inline("cells"))


def _explode_to_cells(df: DataFrame) -> DataFrame:
    measures = [name for name in df.columns if name not in GRAIN_BITS]
    return df.select(*measures, F.inline(_cube_cell_keys(F.struct(*GRAIN_BITS))))


def _cube_cell_keys(place: Column) -> Column:
    def build_cell_key(grain: int) -> Column:
        dimensions = [
            (F.lit(ALL) if grain & bit else place[name]).alias(name)
            for name, bit in GRAIN_BITS.items()
        ]
        return F.struct(F.lit(grain).alias("grain"), *dimensions)

    return F.array(*[build_cell_key(grain) for grain in range(2 ** len(GRAIN_BITS))])


def company_peer_tone(
    spark: SparkSession, data_dir: DataDir, *, n_peers: int = 5
) -> DataFrame:
    """Compare each company's daily tone with its peers' to separate company from sector news.

    Peers are the nearest companies by cosine similarity of their theme counts.
    ``peer_tone`` is the unweighted average of the mean tones of the peers with news that day.
    """
    corpus = Corpus(spark, data_dir)
    hits = corpus.matcher(corpus.companies).hits(corpus.usable_articles)
    # A null theme represents the hit itself, so one pass computes theme profiles and daily tones.
    themes = F.array_append(F.coalesce(list_names("v2themes"), F.array()), None)
    is_hit = F.col("theme").isNull()
    sums = materialize(
        hits.select("label", record_day(), "tone", F.explode(themes).alias("theme"))
        .groupBy(
            "label", "theme", F.when(is_hit, F.col("record_day")).alias("record_day")
        )
        .agg(*tone_sums())
    )
    daily = (
        sums.filter(is_hit).withColumn("tone", mean_tone()).drop("theme", "tone_sum")
    )
    peers = _find_nearest_peers(
        sums.filter(~is_hit).select("theme", "label", "n_articles"), n_peers
    )
    peer_tones = daily.drop("n_articles").toDF("peer", "record_day", "peer_tone")
    ranked_peers = F.sort_array(F.collect_list(F.struct("rank", "peer")))
    return (
        daily.join(peers, "label", "left")
        .join(peer_tones, ["peer", "record_day"], "left")
        .groupBy("label", "record_day")
        .agg(
            F.array_compact(ranked_peers["peer"]).alias("peers"),
            F.max("n_articles").alias("n_articles"),
            F.max("tone").alias("avg_tone"),
            F.count("peer_tone").alias("n_peers"),
            F.avg("peer_tone").alias("peer_tone"),
        )
    )


def _find_nearest_peers(profiles: DataFrame, n_peers: int) -> DataFrame:
    """Rank each label's nearest peers. The dictionary size bounds the number of pairs per theme."""
    dot_products = materialize(
        profiles.join(profiles.toDF("theme", "peer", "n_peer"), "theme")
        .groupBy("label", "peer")
        .agg(
            F.sum(F.col("n_articles").cast("double") * F.col("n_peer")).alias("product")
        )
    )
    is_self_pair = F.col("label") == F.col("peer")
    squared_norms = dot_products.filter(is_self_pair).select("label", "product")
    cosine = F.col("product") / F.sqrt(F.col("square") * F.col("peer_square"))
    pairs = (
        dot_products.filter(~is_self_pair)
        .join(squared_norms.toDF("label", "square"), "label")
        .join(squared_norms.toDF("peer", "peer_square"), "peer")
    )
    order_by = [F.round(cosine, SIMILARITY_DECIMALS).desc(), "peer"]
    return top_n_per_group(pairs, ["label"], order_by, n_peers).select(
        "label", "peer", "rank"
    )
