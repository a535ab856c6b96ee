"""Evaluation of stored in-service predictions against truth from label files.

Evaluation rows are the stored predictions, with repeats removed (per model, delivery, engine
and cycle the latest ``scored_at`` wins, then the highest prediction), joined to the per-cycle
truth of labelled in-service engines. Every report below derives from those rows: accuracy per
model, fleet, delivery and final cycle, per-engine errors and rankings, the engines picked for
timeline review, residual histograms and densities, and model comparisons. ``run_evaluation``
writes all of them as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwear.operators.distribution import histogram, kernel_density
from fleetwear.operators.joins import join_small
from fleetwear.operators.metrics import prediction_errors, regression_metrics
from fleetwear.operators.ranking import ranked
from fleetwear.plans import intake
from fleetwear.session import new_run_dir, stage_table
from fleetwear.sources.sinks import write_table
from fleetwear.sources.tables import read_table

PRED_KEYS = ["model_id", "batch_id", "unit", "time"]
UNIT_KEYS = ["model_id", "batch_id", "unit"]


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """One prediction per (model, batch, unit, time): latest ``scored_at``, then highest value."""
    best = predictions.groupBy(*PRED_KEYS).agg(F.max(F.struct("scored_at", "predicted_rul")).alias("_b"))
    return best.select(*PRED_KEYS, F.col("_b.predicted_rul").alias("predicted_rul"))


def errors_of(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Deduplicated predictions with their truth: residual and absolute error per row."""
    joined = latest_predictions(predictions).join(truth, ["batch_id", "unit", "time"], "inner")
    return prediction_errors(joined, "true_rul", "predicted_rul").select(
        *PRED_KEYS, "true_rul", "predicted_rul", "residual", "abs_error"
    )


def service_prediction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Stored predictions paired with truth: ``model_id, batch_id, unit, time, true_rul, ...``."""
    return errors_of(read_table(spark, folder, "rul_predictions"), intake.label_service_histories(spark, folder))


def staged_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The evaluation rows, written once for queries that pass over them several times."""
    return stage_table(service_prediction_errors(spark, folder), "prediction-errors")


def unit_errors(errors: DataFrame) -> DataFrame:
    """Mean absolute error per model and engine: ``model_id, batch_id, unit, abs_error, rows``."""
    return errors.groupBy(*UNIT_KEYS).agg(F.avg("abs_error").alias("abs_error"), F.count(F.lit(1)).alias("rows"))


def unit_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    return unit_errors(service_prediction_errors(spark, folder))


def unit_ranks(summary: DataFrame) -> DataFrame:
    """Engines ranked by mean absolute error within each model, best first, ties by batch, unit."""
    ordered = ranked(summary.select(*UNIT_KEYS, "abs_error"), ["model_id"], ["abs_error", "batch_id", "unit"])
    return ordered.select("model_id", F.col("rank").cast("bigint").alias("rank"), "batch_id", "unit", "abs_error")


def rank_units(spark: SparkSession, folder: str) -> DataFrame:
    return unit_ranks(unit_error_summary(spark, folder))


def picks(ranks: DataFrame) -> DataFrame:
    """Low (rank 1), medium (rank n div 2 + 1) and high (rank n) engines of each model.

    Only the engine count per model and three wanted ranks per model are joined back, so the
    ranked table itself is never gathered.
    """
    counts = ranks.groupBy("model_id").agg(F.max("rank").alias("_n"))
    wanted = counts.select(
        "model_id",
        F.explode(
            F.array(
                F.struct(F.lit("low").alias("pick"), F.lit(1).cast("bigint").alias("rank")),
                F.struct(F.lit("medium").alias("pick"), (F.floor(F.col("_n") / 2) + 1).cast("bigint").alias("rank")),
                F.struct(F.lit("high").alias("pick"), F.col("_n").cast("bigint").alias("rank")),
            )
        ).alias("_p"),
    ).select("model_id", "_p.pick", "_p.rank")
    return join_small(ranks, wanted, ["model_id", "rank"]).select("model_id", "pick", "batch_id", "unit", "abs_error")


def representative_units(spark: SparkSession, folder: str) -> DataFrame:
    return picks(rank_units(spark, folder))


def timelines(errors: DataFrame, picked: DataFrame) -> DataFrame:
    """True and predicted life by cycle of the picked engines (an engine picked twice repeats)."""
    return join_small(errors, picked.select("model_id", "pick", "batch_id", "unit"), UNIT_KEYS).select(
        "model_id", "pick", "batch_id", "unit", "time", "true_rul", "predicted_rul"
    )


def unit_timelines(spark: SparkSession, folder: str) -> DataFrame:
    errors = staged_errors(spark, folder)
    return timelines(errors, picks(unit_ranks(unit_errors(errors))))


def label_ranges(errors: DataFrame) -> DataFrame:
    return errors.groupBy("model_id").agg(
        F.min("true_rul").alias("min_true_rul"), F.max("true_rul").alias("max_true_rul")
    )


def label_range(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest true remaining life per model (the ideal line's ends)."""
    return label_ranges(service_prediction_errors(spark, folder))


def scatter(errors: DataFrame) -> DataFrame:
    bounds = label_ranges(errors).select(
        "model_id", F.col("min_true_rul").alias("line_min"), F.col("max_true_rul").alias("line_max")
    )
    return join_small(errors, bounds, ["model_id"]).select(
        *PRED_KEYS, "true_rul", "predicted_rul", "line_min", "line_max"
    )


def true_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Every evaluation row with its model's ideal-line bounds."""
    return scatter(service_prediction_errors(spark, folder))


def residual_histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    return histogram(staged_errors(spark, folder), ["model_id"], "residual", bins)


def residual_density(spark: SparkSession, folder: str) -> DataFrame:
    return kernel_density(staged_errors(spark, folder), ["model_id"], "residual")


def residual_density_approx(spark: SparkSession, folder: str) -> DataFrame:
    return kernel_density(staged_errors(spark, folder), ["model_id"], "residual", tolerance=0.01)


def model_metrics(errors: DataFrame) -> DataFrame:
    return regression_metrics(errors, ["model_id"], "true_rul", "predicted_rul")


def evaluate_service_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each model on its labelled rows: ``model_id, rows, mae, rmse, r2``."""
    return run_evaluation(spark, folder, new_run_dir(spark, "evaluation"))


def fleet_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy per model and fleet (fleet taken from the delivery)."""
    errors = service_prediction_errors(spark, folder)
    fleets = read_table(spark, folder, "batches").select("batch_id", "fleet_id")
    return regression_metrics(join_small(errors, fleets, ["batch_id"]), ["model_id", "fleet_id"], "true_rul", "predicted_rul")


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy per model and delivered file."""
    return regression_metrics(service_prediction_errors(spark, folder), ["model_id", "batch_id"], "true_rul", "predicted_rul")


def last_cycles(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    latest = latest_predictions(predictions)
    last = latest.groupBy(*UNIT_KEYS).agg(F.max(F.struct("time", "predicted_rul")).alias("_l"))
    last = last.select(*UNIT_KEYS, F.col("_l.time").alias("time"), F.col("_l.predicted_rul").alias("predicted_rul"))
    return last.join(labels, ["batch_id", "unit"], "left").select(*UNIT_KEYS, "time", "predicted_rul", "final_rul")


def last_cycle_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's prediction at the latest scored cycle of every engine, with its label."""
    return last_cycles(read_table(spark, folder, "rul_predictions"), intake.parse_label_lines(spark, folder))


def final_cycle_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy at each engine's last scored cycle: ``model_id, units, mae, rmse, r2``."""
    errors = service_prediction_errors(spark, folder)
    last = last_cycle_predictions(spark, folder).select(*PRED_KEYS)
    at_last = errors.join(last, PRED_KEYS, "left_semi")
    return regression_metrics(at_last, ["model_id"], "true_rul", "predicted_rul", "units")


def compare_models(errors: DataFrame, model_a: int, model_b: int) -> DataFrame:
    """Head-to-head on rows both models scored: counts of wins and ties, and both MAEs."""
    a = errors.filter(F.col("model_id") == model_a).select("batch_id", "unit", "time", F.col("abs_error").alias("_a"))
    b = errors.filter(F.col("model_id") == model_b).select("batch_id", "unit", "time", F.col("abs_error").alias("_b"))
    both = a.join(b, ["batch_id", "unit", "time"])
    return both.agg(
        F.lit(model_a).cast("bigint").alias("model_a"),
        F.lit(model_b).cast("bigint").alias("model_b"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("_a").alias("mae_a"),
        F.avg("_b").alias("mae_b"),
        F.count(F.when(F.col("_a") < F.col("_b"), 1)).alias("wins_a"),
        F.count(F.when(F.col("_b") < F.col("_a"), 1)).alias("wins_b"),
        F.count(F.when(F.col("_a") == F.col("_b"), 1)).alias("ties"),
    )


def model_comparison(spark: SparkSession, folder: str, model_a: int = 1, model_b: int = 2) -> DataFrame:
    return compare_models(service_prediction_errors(spark, folder), model_a, model_b)


def top_feature_lists(weights: DataFrame, k: int = 10) -> DataFrame:
    """Per model, the names of its ``k`` most important features in rank order."""
    window = Window.partitionBy("model_id").orderBy(F.desc("importance"), F.asc("feature"))
    top = weights.withColumn("_r", F.row_number().over(window)).filter(F.col("_r") <= k)
    return top.groupBy("model_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_r", "feature"))), lambda s: s["feature"]).alias("top_features")
    )


def run_summaries(errors: DataFrame, weights: DataFrame, k: int = 10) -> DataFrame:
    """One row per evaluated model: accuracy, best and worst engine, top features."""
    metrics = model_metrics(errors)
    chosen = picks(unit_ranks(unit_errors(errors)))
    low = chosen.filter(F.col("pick") == "low").select(
        "model_id", F.col("batch_id").alias("best_batch_id"), F.col("unit").alias("best_unit"),
        F.col("abs_error").alias("best_abs_error"),
    )
    high = chosen.filter(F.col("pick") == "high").select(
        "model_id", F.col("batch_id").alias("worst_batch_id"), F.col("unit").alias("worst_unit"),
        F.col("abs_error").alias("worst_abs_error"),
    )
    tops = top_feature_lists(weights, k)
    out = metrics.join(low, "model_id", "left").join(high, "model_id", "left").join(tops, "model_id", "left")
    return out.select(
        "model_id", "rows", "mae", "rmse", "r2", "best_batch_id", "best_unit", "best_abs_error",
        "worst_batch_id", "worst_unit", "worst_abs_error",
        F.coalesce(F.col("top_features"), F.array().cast("array<string>")).alias("top_features"),
    )


def model_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return run_summaries(staged_errors(spark, folder), read_table(spark, folder, "feature_weights"))


def diagnostics(errors: DataFrame, weights: DataFrame, k: int = 10, bins: int = 30) -> DataFrame:
    """One row per model: top features, ideal-line bounds, histogram and density as arrays.

    Models with weights but no truth get only their top features, like scoring without
    labels. Arrays are bounded: k features, ``bins`` bins, 200 density points.
    """
    tops = top_feature_lists(weights, k)
    ranges = label_ranges(errors)
    hist = histogram(errors, ["model_id"], "residual", bins).groupBy("model_id").agg(
        F.sort_array(F.collect_list(F.struct("bin", "lower", "upper", "count"))).alias("histogram")
    )
    dens = kernel_density(errors, ["model_id"], "residual").groupBy("model_id").agg(
        F.sort_array(F.collect_list(F.struct("point", "x", "density"))).alias("density")
    )
    models = tops.select("model_id").unionByName(ranges.select("model_id")).distinct()
    out = models.join(tops, "model_id", "left").join(ranges, "model_id", "left")
    out = out.join(hist, "model_id", "left").join(dens, "model_id", "left")
    return out.select(
        "model_id",
        F.coalesce(F.col("top_features"), F.array().cast("array<string>")).alias("top_features"),
        F.col("min_true_rul").alias("line_min"),
        F.col("max_true_rul").alias("line_max"),
        "histogram",
        "density",
    )


def scoring_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """The diagnostics bundle of every model after scoring."""
    return diagnostics(staged_errors(spark, folder), read_table(spark, folder, "feature_weights"))


def run_evaluation(spark: SparkSession, input_folder: str, output_folder: str, skip_existing: bool = False) -> DataFrame:
    """Write every evaluation table below ``output_folder`` and return the per-model metrics.

    Tables are overwritten by default; with ``skip_existing`` a table already present is kept.
    The evaluation rows are written once and shared by all reports.
    """
    out = output_folder.rstrip("/")
    errors = staged_errors(spark, input_folder)
    weights = read_table(spark, input_folder, "feature_weights")
    summary = unit_errors(errors)
    ranks = unit_ranks(summary)
    chosen = picks(ranks)
    tables = {
        "service_prediction_errors": errors,
        "unit_error_summary": summary,
        "rank_units": ranks,
        "representative_units": chosen,
        "unit_timelines": timelines(errors, chosen),
        "true_vs_predicted": scatter(errors),
        "residual_histogram": histogram(errors, ["model_id"], "residual"),
        "residual_density": kernel_density(errors, ["model_id"], "residual"),
        "model_run_summary": run_summaries(errors, weights),
        "label_range": label_ranges(errors),
        "batch_metrics": regression_metrics(errors, ["model_id", "batch_id"], "true_rul", "predicted_rul"),
        "fleet_metrics": regression_metrics(
            join_small(errors, read_table(spark, input_folder, "batches").select("batch_id", "fleet_id"), ["batch_id"]),
            ["model_id", "fleet_id"], "true_rul", "predicted_rul",
        ),
        "final_cycle_metrics": regression_metrics(
            errors.join(
                last_cycles(read_table(spark, input_folder, "rul_predictions"), intake.parse_label_lines(spark, input_folder))
                .select(*PRED_KEYS),
                PRED_KEYS, "left_semi",
            ),
            ["model_id"], "true_rul", "predicted_rul", "units",
        ),
        "metrics": model_metrics(errors),
    }
    for name, df in tables.items():
        write_table(df, f"{out}/{name}", skip_existing=skip_existing)
    return spark.read.parquet(f"{out}/metrics")


# DuckDB statements of the evaluation queries, used by the tests as independent checks.
SERVICE_PREDICTION_ERRORS_SQL = f"""
WITH p AS (
  SELECT model_id, batch_id, unit, time, predicted_rul FROM rul_predictions
  QUALIFY row_number() OVER (PARTITION BY model_id, batch_id, unit, time ORDER BY scored_at DESC, predicted_rul DESC) = 1
), t AS ({intake.LABEL_SERVICE_HISTORIES_SQL})
SELECT p.model_id, p.batch_id, p.unit, p.time, t.true_rul, p.predicted_rul,
       t.true_rul - p.predicted_rul AS residual, abs(t.true_rul - p.predicted_rul) AS abs_error
FROM p JOIN t USING (batch_id, unit, time)
"""

UNIT_ERROR_SUMMARY_SQL = f"""
SELECT model_id, batch_id, unit, avg(abs_error) AS abs_error, count(*) AS rows
FROM ({SERVICE_PREDICTION_ERRORS_SQL}) GROUP BY ALL
"""

RANK_UNITS_SQL = f"""
SELECT model_id, row_number() OVER (PARTITION BY model_id ORDER BY abs_error, batch_id, unit) AS rank, batch_id, unit, abs_error
FROM ({UNIT_ERROR_SUMMARY_SQL})
"""

REPRESENTATIVE_UNITS_SQL = f"""
WITH r AS ({RANK_UNITS_SQL}), n AS (SELECT model_id, max(rank) AS n FROM r GROUP BY model_id),
w AS (SELECT model_id, 'low' AS pick, 1 AS rank FROM n
      UNION ALL SELECT model_id, 'medium', n // 2 + 1 FROM n
      UNION ALL SELECT model_id, 'high', n FROM n)
SELECT w.model_id, w.pick, r.batch_id, r.unit, r.abs_error FROM w JOIN r USING (model_id, rank)
"""

UNIT_TIMELINES_SQL = f"""
SELECT p.model_id, p.pick, e.batch_id, e.unit, e.time, e.true_rul, e.predicted_rul
FROM ({REPRESENTATIVE_UNITS_SQL}) p JOIN ({SERVICE_PREDICTION_ERRORS_SQL}) e USING (model_id, batch_id, unit)
"""

LABEL_RANGE_SQL = f"""
SELECT model_id, min(true_rul) AS min_true_rul, max(true_rul) AS max_true_rul FROM ({SERVICE_PREDICTION_ERRORS_SQL}) GROUP BY model_id
"""

TRUE_VS_PREDICTED_SQL = f"""
SELECT e.model_id, e.batch_id, e.unit, e.time, e.true_rul, e.predicted_rul, r.min_true_rul AS line_min, r.max_true_rul AS line_max
FROM ({SERVICE_PREDICTION_ERRORS_SQL}) e JOIN ({LABEL_RANGE_SQL}) r USING (model_id)
"""

RESIDUAL_HISTOGRAM_SQL = f"""
WITH e AS ({SERVICE_PREDICTION_ERRORS_SQL}),
b0 AS (SELECT model_id, min(residual) AS lo, max(residual) AS hi FROM e GROUP BY model_id),
b AS (SELECT model_id, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM b0),
w AS (SELECT *, (hi - lo) / 30 AS width FROM b),
c AS (SELECT e.model_id, CAST(least(floor((e.residual - w.lo) / w.width), 29) AS INTEGER) AS bin, count(*) AS n
      FROM e JOIN w USING (model_id) GROUP BY ALL),
g AS (SELECT model_id, lo, width, CAST(i AS INTEGER) AS bin FROM w, range(30) t(i))
SELECT g.model_id, g.bin, g.lo + g.bin * g.width AS lower, g.lo + g.bin * g.width + g.width AS upper, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c USING (model_id, bin)
"""

RESIDUAL_DENSITY_SQL = f"""
WITH e AS ({SERVICE_PREDICTION_ERRORS_SQL}),
p AS (SELECT model_id, count(residual) AS n, min(residual) AS lo, max(residual) AS hi,
             stddev_samp(residual) * pow(count(residual), -0.2) AS bw
      FROM e GROUP BY model_id HAVING stddev_samp(residual) > 0),
g AS (SELECT model_id, n, bw, CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 199.0 AS x FROM p, range(200) t(i))
SELECT g.model_id, g.point, g.x,
       sum(exp(-0.5 * ((g.x - e.residual) / g.bw) * ((g.x - e.residual) / g.bw))) / sqrt(2 * pi()) / (g.n * g.bw) AS density
FROM g JOIN e USING (model_id) GROUP BY g.model_id, g.point, g.x, g.n, g.bw
"""

_METRICS = """count(*) AS rows, avg(abs(true_rul - predicted_rul)) AS mae,
  sqrt(avg((true_rul - predicted_rul) * (true_rul - predicted_rul))) AS rmse,
  CASE WHEN var_pop(true_rul) * count(*) <= 0 THEN CASE WHEN sum((true_rul - predicted_rul) * (true_rul - predicted_rul)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum((true_rul - predicted_rul) * (true_rul - predicted_rul)) / (var_pop(true_rul) * count(*)) END AS r2"""

EVALUATE_SERVICE_PREDICTIONS_SQL = f"""
SELECT model_id, {_METRICS} FROM ({SERVICE_PREDICTION_ERRORS_SQL}) GROUP BY model_id
"""

FLEET_METRICS_SQL = f"""
SELECT e.model_id, b.fleet_id, {_METRICS} FROM ({SERVICE_PREDICTION_ERRORS_SQL}) e JOIN batches b USING (batch_id) GROUP BY e.model_id, b.fleet_id
"""

BATCH_METRICS_SQL = f"""
SELECT model_id, batch_id, {_METRICS} FROM ({SERVICE_PREDICTION_ERRORS_SQL}) GROUP BY model_id, batch_id
"""

LAST_CYCLE_PREDICTIONS_SQL = f"""
WITH p AS (
  SELECT model_id, batch_id, unit, time, predicted_rul FROM rul_predictions
  QUALIFY row_number() OVER (PARTITION BY model_id, batch_id, unit, time ORDER BY scored_at DESC, predicted_rul DESC) = 1
), last AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY model_id, batch_id, unit ORDER BY time DESC) = 1)
SELECT last.model_id, last.batch_id, last.unit, last.time, last.predicted_rul, l.final_rul
FROM last LEFT JOIN ({intake.PARSE_LABEL_LINES_SQL}) l USING (batch_id, unit)
"""

FINAL_CYCLE_METRICS_SQL = f"""
SELECT e.model_id, count(*) AS units, avg(e.abs_error) AS mae,
  sqrt(avg(e.residual * e.residual)) AS rmse,
  CASE WHEN var_pop(e.true_rul) * count(*) <= 0 THEN CASE WHEN sum(e.residual * e.residual) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum(e.residual * e.residual) / (var_pop(e.true_rul) * count(*)) END AS r2
FROM ({SERVICE_PREDICTION_ERRORS_SQL}) e JOIN ({LAST_CYCLE_PREDICTIONS_SQL}) l USING (model_id, batch_id, unit, time)
GROUP BY e.model_id
"""

MODEL_COMPARISON_SQL = f"""
WITH e AS ({SERVICE_PREDICTION_ERRORS_SQL}),
j AS (SELECT a.abs_error AS ea, b.abs_error AS eb FROM e a JOIN e b USING (batch_id, unit, time) WHERE a.model_id = 1 AND b.model_id = 2)
SELECT CAST(1 AS BIGINT) AS model_a, CAST(2 AS BIGINT) AS model_b, count(*) AS rows, avg(ea) AS mae_a, avg(eb) AS mae_b,
       count(*) FILTER (WHERE ea < eb) AS wins_a, count(*) FILTER (WHERE eb < ea) AS wins_b, count(*) FILTER (WHERE ea = eb) AS ties
FROM j
"""

MODEL_RUN_SUMMARY_SQL = f"""
WITH m AS ({EVALUATE_SERVICE_PREDICTIONS_SQL}), r AS ({REPRESENTATIVE_UNITS_SQL}),
t AS (SELECT model_id, list(feature ORDER BY rank) AS top_features FROM (
        SELECT model_id, feature, row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature) AS rank
        FROM feature_weights) WHERE rank <= 10 GROUP BY model_id)
SELECT m.model_id, m.rows, m.mae, m.rmse, m.r2,
       lo.batch_id AS best_batch_id, lo.unit AS best_unit, lo.abs_error AS best_abs_error,
       hi.batch_id AS worst_batch_id, hi.unit AS worst_unit, hi.abs_error AS worst_abs_error,
       coalesce(t.top_features, []) AS top_features
FROM m LEFT JOIN (SELECT * FROM r WHERE pick = 'low') lo USING (model_id)
       LEFT JOIN (SELECT * FROM r WHERE pick = 'high') hi USING (model_id)
       LEFT JOIN t USING (model_id)
"""
