"""Bootstrap estimates for gauges and rankings, using distributed resampling."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newstone.functions.display import clip_symmetric
from newstone.functions.numbers import mean_tone, pooled_sums
from newstone.operators.gauge import GAUGE_KEY, gauges
from newstone.operators.groups import salted_join
from newstone.operators.ranking import RANKING_KEY, top_companies
from newstone.session import materialize, ship_library
from newstone.settings import TONE_LIMIT

CELLS_PER_BLOCK = 20_000
DRAWS_PER_BATCH = 100


def bootstrap_gauge_intervals(
    articles: DataFrame,
    draws: int = 1_000,
    confidence_level: float = 0.95,
    seed: int = 0,
    cells_per_block: int = CELLS_PER_BLOCK,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each run and scope that has a gauge.

    Returns ``n_rows``, ``gauge``, ``gauge_low`` and ``gauge_high``. Each input article has a
    ``tone`` and the sorted ``labels`` of its hits, and is resampled as a single unit.
    """
    cells = _aggregate_cells(articles, GAUGE_KEY)
    tones = _resample_tones(cells, GAUGE_KEY, draws, seed, cells_per_block)
    is_original = F.col("draw") == 0
    tail_prob = (1 - confidence_level) / 2
    bounds = F.percentile(
        F.when(~is_original, F.col("gauge")), [tail_prob, 1 - tail_prob]
    )
    intervals = (
        gauges(tones, by=[*GAUGE_KEY, "draw"])
        .groupBy(*GAUGE_KEY)
        .agg(
            F.max(F.when(is_original, F.col("gauge"))).alias("gauge"),
            clip_symmetric(bounds[0], TONE_LIMIT).alias("gauge_low"),
            clip_symmetric(bounds[1], TONE_LIMIT).alias("gauge_high"),
        )
    )
    sample_sizes = cells.groupBy(*GAUGE_KEY).agg(F.sum("weight").alias("n_rows"))
    return sample_sizes.join(intervals.dropna(subset="gauge"), list(GAUGE_KEY))


def bootstrap_rank_probabilities(
    articles: DataFrame, draws: int = 1_000, seed: int = 0
) -> DataFrame:
    """Estimate, per run, how likely each ranked company is to stay ranked and to keep its rank.

    The input is the same as for ``bootstrap_gauge_intervals``. A draw that produces no ranking
    counts as a miss for every company.
    """
    tones = _resample_tones(
        _aggregate_cells(articles, RANKING_KEY), RANKING_KEY, draws, seed
    )
    # Round so that equal means tie regardless of floating-point summation order.
    stats = tones.withColumn("avg_tone", F.round(mean_tone(), 9))
    is_original = F.col("draw") == 0
    n_articles = F.col("n_articles").cast("bigint").alias("n_articles")
    published = F.struct("rank", n_articles, mean_tone().alias("avg_tone"))
    same_rank_draws = F.when(F.col("published").isNotNull(), F.col("n_draws"))
    return (
        top_companies(stats, by=[*RANKING_KEY, "draw"])
        .groupBy(*RANKING_KEY, "label", "rank")
        .agg(
            F.max(F.when(is_original, published)).alias("published"),
            F.count_if(~is_original).alias("n_draws"),
        )
        .groupBy(*RANKING_KEY, "label")
        .agg(
            F.max("published").alias("published"),
            (F.sum("n_draws") / draws).alias("p_top_ten"),
            (F.sum(same_rank_draws) / draws).alias("p_same_rank"),
        )
        .dropna(subset="p_same_rank")
        .select(
            *RANKING_KEY,
            "published.rank",
            "label",
            "published.n_articles",
            "published.avg_tone",
            "p_top_ten",
            "p_same_rank",
        )
    )


def _aggregate_cells(articles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Group each run's articles into one ``cell`` per labels and tone, counted in ``weight``."""
    grouped = articles.groupBy(*by, "labels", "tone").agg(F.count("*").alias("weight"))
    return materialize(grouped.withColumn("cell", F.xxhash64("labels", "tone")))


def _resample_tones(
    cells: DataFrame,
    by: Sequence[str],
    draws: int,
    seed: int,
    cells_per_block: int = CELLS_PER_BLOCK,
) -> DataFrame:
    """Compute hit counts and tone sums per run, ``draw`` and label. Draw 0 is the original sample.

    A run's cells are split into blocks of bounded size. Each draw samples exactly as many articles
    as the run has, regardless of the number of blocks.
    """
    ship_library(cells.sparkSession)

    def resample_block(
        key: tuple, block: pd.DataFrame, layout: pd.DataFrame
    ) -> pd.DataFrame:
        *run_key, run_seed, block_id = key
        block = block.sort_values("cell", ignore_index=True)
        hits = (
            pd.get_dummies(block["labels"].explode(), dtype=float)
            .groupby(level=0)
            .sum()
        )
        measures = np.hstack(
            [hits.to_numpy(), hits.to_numpy() * block[["tone"]].to_numpy()]
        )
        weights = block["weight"].to_numpy()
        [block_ids], [block_weights] = layout["numbers"], layout["weights"]
        index = int(np.searchsorted(block_ids, block_id))
        sums = [weights[np.newaxis] @ measures]
        for batch in generate_block_draws(
            weights, block_weights, index, int(run_seed) % 2**63, draws
        ):
            sums.append(batch.astype(float) @ measures)
        counts, tone_sums = np.split(np.vstack(sums).T, 2)
        per_label = {
            "label": hits.columns,
            "n_articles": list(counts),
            "tone_sum": list(tone_sums),
        }
        return pd.DataFrame(dict(zip(by, run_key)) | per_label)

    block_counts = cells.groupBy(*by).agg(
        F.ceil(F.count("*") / cells_per_block).alias("n_blocks")
    )
    block_key = [*by, "run_seed", "block"]
    blocks = materialize(
        salted_join(cells, block_counts, by, spread_by="cell").withColumns(
            {
                "run_seed": F.xxhash64(F.lit(seed), *by),
                "block": F.pmod("cell", "n_blocks"),
            }
        )
    )
    sorted_blocks = F.sort_array(F.collect_list(F.struct("block", "weight")))
    layouts = materialize(
        blocks.groupBy(block_key)
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*by, "run_seed")
        .agg(
            sorted_blocks["block"].alias("numbers"),
            sorted_blocks["weight"].alias("weights"),
        )
        .withColumn("block", F.explode("numbers"))
    )
    run_key_ddl = ", ".join(map(" ".join, cells.select(*by).dtypes))
    schema = (
        f"{run_key_ddl}, label string, n_articles array<double>, tone_sum array<double>"
    )
    # The data is small but compute-heavy, so pin the partition count to prevent AQE coalescing.
    n_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks, layouts = (
        df.repartition(n_partitions, *block_key).groupBy(block_key)
        for df in (blocks, layouts)
    )
    return (
        blocks.cogroup(layouts)
        .applyInPandas(resample_block, schema)
        .select(
            "*",
            F.posexplode(F.arrays_zip("n_articles", "tone_sum")).alias("draw", "sums"),
        )
        .select(*by, "draw", "label", "sums.*")
        .groupBy(*by, "draw", "label")
        .agg(*pooled_sums())
    )


def generate_block_draws(
    weights: np.ndarray,
    block_weights: np.ndarray,
    block: int,
    run_seed: int,
    draws: int,
) -> Iterator[np.ndarray]:
    """Yield how many times each cell of a block is sampled, in batches of draws.

    All blocks of a run use the same seeded multinomial to allocate each draw across blocks, so
    tasks agree without coordination. Each block then samples its allocation from its own cells.
    """
    run_rng = np.random.default_rng([run_seed, 1])
    block_rng = np.random.default_rng([run_seed, 2, block])
    n_rows = block_weights.sum()
    for start in range(0, draws, DRAWS_PER_BATCH):
        sizes = run_rng.multinomial(
            n_rows, block_weights / n_rows, min(DRAWS_PER_BATCH, draws - start)
        )
        yield block_rng.multinomial(sizes[:, block], weights / weights.sum())
