"""Decompose tone into additive effects, estimating each while controlling for the others.

The model is ridge regression on binary features, with no intercept or feature scaling.

The normal equations are solved with the conjugate gradient method, using one pass over the rows
per iteration, so the Gram matrix is never built. Every eigenvalue of the system is at least the
penalty, so the residual norm divided by the penalty bounds the error of every effect. A loss-based
stopping criterion could not guarantee that for a feature present in five rows out of billions.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.records import record_day
from newstone.functions.text import list_names
from newstone.operators.groups import MAX_SALTS, lookup_value
from newstone.session import materialize
from newstone.sources.inputs import DataDir

MAX_DENSE_FEATURES = 500_000
MAX_ITERATIONS = 2_000


def outlet_adjusted_tone(
    spark: SparkSession, data_dir: DataDir, *, penalty: float = 5
) -> DataFrame:
    """Estimate each company's tone, controlling for the bias of the outlets that cover it.

    A hit's tone is modelled as the overall mean plus a company effect plus an outlet effect. The
    penalty shrinks the effects of rare companies and outlets towards zero.
    """
    features = F.array(
        F.concat(F.lit("company:"), "label"), F.concat(F.lit("outlet:"), "outlet")
    )
    hits = Corpus(spark, data_dir).company_hits()
    observations = hits.select(
        F.lit("all").alias("period"), features.alias("features"), "tone"
    )
    kind_and_name = F.split("feature", ":", 2)
    return fit_tone_effects(observations, penalty).select(
        kind_and_name[0].alias("kind"),
        kind_and_name[1].alias("name"),
        F.col("n_rows").alias("n_articles"),
        "avg_tone",
        "effect",
    )


def theme_tone_effects(
    spark: SparkSession, data_dir: DataDir, *, penalty: float = 10, min_rows: int = 5
) -> DataFrame:
    """Estimate each theme's effect on article tone, controlling for the day and other themes."""
    themes = F.sort_array(list_names("v2themes"))
    articles = Corpus(spark, data_dir).usable_articles
    observations = articles.select(
        record_day().alias("period"), themes.alias("features"), "tone"
    )
    return fit_tone_effects(observations, penalty, min_rows).withColumnRenamed(
        "feature", "theme"
    )


def fit_tone_effects(
    observations: DataFrame, penalty: float, min_rows: int = 1
) -> DataFrame:
    """Return ``n_rows``, ``avg_tone`` and ``effect`` per feature with at least ``min_rows`` rows.

    The regression target is an observation's ``tone`` minus the mean tone of its ``period``.
    Observations with the same ``period`` and ``features`` are aggregated before fitting.
    """
    weight = F.sum("weight")
    tone_sum = F.sum("tone_sum")
    weighted_rows = materialize(
        observations.groupBy("period", "features").agg(
            F.count("*").alias("weight"), F.sum("tone").alias("tone_sum")
        )
    )
    period_means = weighted_rows.groupBy("period").agg(
        (tone_sum / weight).alias("mood")
    )
    feature_stats = materialize(
        weighted_rows.withColumn("feature", F.explode("features"))
        .groupBy("period", "feature")
        .agg(weight.alias("weight"), tone_sum.alias("tone_sum"))
        .withColumn("mood", lookup_value(period_means, "period"))
        .groupBy("feature")
        .agg(
            weight.alias("n_rows"),
            (tone_sum / weight).alias("avg_tone"),
            (tone_sum - F.sum(F.col("weight") * F.col("mood"))).alias("target_sum"),
        )
        .filter(F.col("n_rows") >= min_rows)
    )
    return fit_ridge_effects(weighted_rows, feature_stats, penalty).drop("target_sum")


def fit_ridge_effects(
    weighted_rows: DataFrame,
    feature_stats: DataFrame,
    penalty: float,
    tolerance: float = 0.001,
    max_dense: int = MAX_DENSE_FEATURES,
) -> DataFrame:
    """Return ``feature_stats`` with each feature's ridge regression coefficient as ``effect``.

    Each row of ``weighted_rows`` lists its distinct ``features`` and represents ``weight``
    identical observations. ``feature_stats`` has one row per ``feature`` to fit, with its
    observation count ``n_rows`` and summed targets ``target_sum``. Both inputs are read repeatedly
    and should be materialized.

    With up to ``max_dense`` features, the solver sends a dense vector to the tasks. Above that,
    the vector is kept in a DataFrame and joined.
    """
    local_stats = (
        feature_stats.select("feature", "n_rows", "target_sum")
        .limit(max_dense + 1)
        .toArrow()
    )
    if local_stats.num_rows <= max_dense:
        effects = _solve_with_vectors(
            weighted_rows, local_stats.sort_by("feature"), penalty, tolerance
        )
    else:
        effects = _solve_with_joins(weighted_rows, feature_stats, penalty, tolerance)
    return feature_stats.join(effects, "feature")


def _solve_with_vectors(
    weighted_rows: DataFrame, feature_stats: pa.Table, penalty: float, tolerance: float
) -> DataFrame:
    names = feature_stats["feature"].combine_chunks()

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode each batch of rows as one sparse block of the design matrix."""
        for batch in batches:
            col_idx = pc.index_in(batch["features"].flatten(), names)
            row_idx = pc.list_parent_indices(batch["features"]).filter(
                col_idx.is_valid()
            )
            block = {
                "owners": row_idx,
                "columns": col_idx.drop_null(),
                "weights": batch["weight"],
            }
            yield pa.record_batch(
                {
                    name: [array.to_numpy().astype(np.int64).tobytes()]
                    for name, array in block.items()
                }
            )

    def matvec(direction: np.ndarray) -> np.ndarray:
        def multiply_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(direction))
            for block in (block for batch in batches for block in batch.to_pylist()):
                row_idx, col_idx, weights = (
                    np.frombuffer(raw, np.int64) for raw in block.values()
                )
                fitted = weights * np.bincount(
                    row_idx, direction[col_idx], len(weights)
                )
                sums += np.bincount(col_idx, fitted[row_idx], len(sums))
            yield pa.record_batch(
                {"column": np.flatnonzero(sums), "sum": sums[sums != 0]}
            )

        partial_sums = blocks.mapInArrow(multiply_blocks, "column bigint, sum double")
        totals = partial_sums.groupBy("column").agg(F.sum("sum").alias("sum")).toArrow()
        product = penalty * direction
        product[totals["column"].to_numpy()] += totals["sum"].to_numpy()
        return product

    blocks = weighted_rows.select("features", "weight").mapInArrow(
        encode_blocks, "owners binary, columns binary, weights binary"
    )
    diagonal = feature_stats["n_rows"].to_numpy() + penalty
    blocks.persist()
    try:
        effects = _solve_conjugate_gradient(
            matvec,
            feature_stats["target_sum"].to_numpy(),
            diagonal,
            tolerance * penalty,
        )
    finally:
        blocks.unpersist()
    return weighted_rows.sparkSession.createDataFrame(
        pa.table({"feature": names, "effect": effects})
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    residual: np.ndarray,
    diagonal: np.ndarray,
    max_residual: float,
) -> np.ndarray:
    solution = direction = np.zeros(len(residual))
    prev_rho = np.inf
    for _ in range(MAX_ITERATIONS):
        if np.linalg.norm(residual) <= max_residual:
            return solution
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / prev_rho * direction
        product = matvec(direction)
        step_size = rho / (direction @ product)
        prev_rho = rho
        solution = solution + step_size * direction
        residual = residual - step_size * product
    raise RuntimeError(f"Ridge regression did not converge in {MAX_ITERATIONS} steps")


def _solve_with_joins(
    weighted_rows: DataFrame, feature_stats: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    matrix_entries = materialize(
        weighted_rows.withColumn("row_id", F.monotonically_increasing_id())
        .withColumn("salt", F.spark_partition_id() % MAX_SALTS)
        .select("row_id", "salt", "weight", F.explode("features").alias("feature"))
    )
    salts = matrix_entries.groupBy("feature").agg(F.collect_set("salt").alias("salts"))
    state = materialize(feature_stats.join(salts, "feature")).withColumns(
        {"residual": F.col("target_sum"), "effect": F.lit(0.0), "direction": F.lit(0.0)}
    )
    residual = F.col("residual")
    direction = F.col("direction")
    preconditioned = residual / (F.col("n_rows") + penalty)
    product = F.col("pushed") + penalty * direction
    prev_rho = float("inf")
    for _ in range(MAX_ITERATIONS):
        norm, rho = state.agg(
            F.sqrt(F.sum(residual * residual)), F.sum(residual * preconditioned)
        ).first()
        if norm <= tolerance * penalty:
            return state.select("feature", "effect")
        state = state.withColumn(
            "direction", preconditioned + rho / prev_rho * direction
        )
        gram_product = (
            matrix_entries.join(
                state.withColumn("salt", F.explode("salts")), ["feature", "salt"]
            )
            .withColumn("fitted", F.sum(direction).over(Window.partitionBy("row_id")))
            .groupBy("feature")
            .agg(F.sum(F.col("weight") * F.col("fitted")).alias("pushed"))
        )
        state = materialize(state.drop("pushed").join(gram_product, "feature"))
        step_size = rho / state.agg(F.sum(direction * product)).first()[0]
        prev_rho = rho
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * product,
            }
        )
    raise RuntimeError(f"Ridge regression did not converge in {MAX_ITERATIONS} steps")
