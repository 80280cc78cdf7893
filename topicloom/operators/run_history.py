"""Run history analyses for choosing optimizers, hyperparameters and budgets. Each applies ``clean_runs`` first."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lag,
    least,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    try_divide,
    when,
)

from topicloom.functions.parsing import finite_or_null, abs_or_null
from topicloom.settings import EM, ONLINE

# A curve has converged once it is within this relative tolerance of its best mean log perplexity.
CONVERGENCE_TOLERANCE = 0.01
# The Pareto frontier is first computed per time bucket of this width, so no single task processes a whole corpus.
_TIME_BUCKET_SECONDS = 65_536
_CURVE_KEY = ["corpus", "optimizer", "k"]


def clean_runs(run_stats: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated runs with run_id and ``columns`` (all by default).

    Durations are converted to absolute values, and NaN and infinite values are replaced with null.
    """
    cleaned_cols = {
        name: abs_or_null(col(name)) for name in ("fit_seconds", "eval_seconds")
    }
    cleaned_cols |= {
        name: finite_or_null(col(name))
        for name, data_type in run_stats.dtypes
        if data_type == "double"
    }
    return (
        run_stats.withColumns(cleaned_cols)
        .select(["run_id", *columns] if columns else run_stats.columns)
        .distinct()
    )


def compare_optimizers(run_stats: DataFrame) -> DataFrame:
    """Compare EM and Online on mean fit time and best test perplexity, per (corpus, k, iterations) run with both."""
    runs = clean_runs(
        run_stats, *_CURVE_KEY, "iterations", "fit_seconds", "test_log_perplexity"
    )
    filters = {"em": col("optimizer") == EM, "online": col("optimizer") == ONLINE}
    metrics = runs.groupBy("corpus", "k", "iterations").agg(
        *(count_if(cond).alias(f"{name}_runs") for name, cond in filters.items()),
        *(
            avg(when(cond, col("fit_seconds"))).alias(f"{name}_seconds")
            for name, cond in filters.items()
        ),
        *(
            F.min(when(cond, col("test_log_perplexity"))).alias(f"{name}_best")
            for name, cond in filters.items()
        ),
    )
    return metrics.filter(least("em_runs", "online_runs") > 0).withColumns(
        {
            "time_ratio": try_divide("online_seconds", "em_seconds"),
            "faster": _winning_optimizer(col("em_seconds"), col("online_seconds")),
            "better": _winning_optimizer(col("em_best"), col("online_best")),
        }
    )


def select_best_runs(run_stats: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` runs per corpus and optimizer, ranked by ascending test perplexity, fit time and run_id."""
    detail_cols = [
        "alpha",
        "beta",
        "k",
        "iterations",
        "fit_seconds",
        "test_log_perplexity",
    ]
    runs = clean_runs(run_stats, "corpus", "optimizer", *detail_cols).dropna(
        subset="test_log_perplexity"
    )
    sort_keys = ["test_log_perplexity", asc_nulls_last("fit_seconds"), "run_id"]
    rank = row_number().over(
        Window.partitionBy("corpus", "optimizer").orderBy(*sort_keys)
    )
    return runs.select(
        "corpus", "optimizer", rank.alias("rank"), "run_id", *detail_cols
    ).filter(col("rank") <= top_n)


def compute_convergence_curves(run_stats: DataFrame) -> DataFrame:
    """Compute mean test log perplexity by iteration count, and iterations to converge, per corpus, optimizer and k."""
    runs = clean_runs(
        run_stats, *_CURVE_KEY, "iterations", "fit_seconds", "test_log_perplexity"
    )
    points = (
        runs.dropna(subset="test_log_perplexity")
        .groupBy(*_CURVE_KEY, "iterations")
        .agg(
            count("*").alias("runs"),
            avg("test_log_perplexity").alias("mean_log_perplexity"),
            avg("fit_seconds").alias("mean_seconds"),
        )
    )
    window = Window.partitionBy(*_CURVE_KEY)
    mean = col("mean_log_perplexity")
    best_mean = col("least")
    has_converged = mean - best_mean <= CONVERGENCE_TOLERANCE * F.abs(best_mean)
    return (
        points.withColumn(
            "ratio_to_previous",
            try_divide(mean, lag(mean).over(window.orderBy("iterations"))),
        )
        .withColumn("least", F.min(mean).over(window))
        .withColumn(
            "enough_iterations",
            F.min(when(has_converged, col("iterations"))).over(window),
        )
        .drop("least")
    )


def estimate_iteration_costs(run_stats: DataFrame) -> DataFrame:
    """Regress fit time on iterations (least squares) and compute mean evaluation time, per corpus, optimizer and k."""
    runs = clean_runs(
        run_stats, *_CURVE_KEY, "iterations", "fit_seconds", "eval_seconds"
    ).dropna(subset="fit_seconds")
    can_regress = F.min("iterations") < F.max("iterations")
    return runs.groupBy(*_CURVE_KEY).agg(
        count("*").alias("runs"),
        when(can_regress, regr_slope("fit_seconds", "iterations")).alias(
            "seconds_per_iteration"
        ),
        when(can_regress, regr_intercept("fit_seconds", "iterations")).alias(
            "setup_seconds"
        ),
        avg("eval_seconds").alias("mean_eval_seconds"),
    )


def find_pareto_frontier(run_stats: DataFrame) -> DataFrame:
    """Return the runs that are Pareto-optimal in fit time and test perplexity within each corpus."""
    metric_cols = ["fit_seconds", "test_log_perplexity"]
    runs = clean_runs(run_stats, *_CURVE_KEY, "iterations", *metric_cols).dropna(
        subset=metric_cols
    )
    points = runs.groupBy("corpus", "fit_seconds").agg(
        F.min("test_log_perplexity").alias("test_log_perplexity")
    )
    time_bucket = floor(col("fit_seconds") / _TIME_BUCKET_SECONDS)
    frontier = _filter_non_dominated(
        _filter_non_dominated(points, "corpus", time_bucket), "corpus"
    )
    return runs.join(frontier, ["corpus", *metric_cols], "left_semi").select(
        *runs.columns
    )


def _filter_non_dominated(
    points: DataFrame, *partition_cols: Column | str
) -> DataFrame:
    """Keep the points with lower perplexity than every faster point in their window partition."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("fit_seconds")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_min = coalesce(
        F.min("test_log_perplexity").over(window), lit(float("inf"))
    )
    return (
        points.withColumn("to_beat", previous_min)
        .filter(col("test_log_perplexity") < col("to_beat"))
        .drop("to_beat")
    )


def _winning_optimizer(em: Column, online: Column) -> Column:
    return when(em < online, EM).when(online < em, ONLINE).when(em == online, "tie")
