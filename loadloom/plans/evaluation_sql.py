"""DuckDB SQL queries for classification and forecast metrics."""

from loadloom.plans.inputs_sql import HOURLY_MEANS_CTES

_CLASS_METRICS_CTES = """
decided AS (FROM class_predictions WHERE y_true IS NOT NULL AND y_pred IS NOT NULL),
labels AS (SELECT DISTINCT model_name, unnest([y_true, y_pred]) AS label FROM decided),
classes AS (
    SELECT model_name, label, count(*) FILTER (y_true = label AND y_pred = label) AS correct,
           count(*) FILTER (y_true = label) AS support,
           coalesce(correct / nullif(count(*) FILTER (y_pred = label), 0), 0) AS precision,
           coalesce(correct / nullif(support, 0), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
    FROM labels JOIN decided USING (model_name)
    GROUP BY model_name, label
),
weighted AS (
    SELECT model_name, sum(support)::BIGINT AS n_rows, sum(correct) / n_rows AS accuracy,
           weighted_avg(precision, support) AS precision, weighted_avg(recall, support) AS recall,
           weighted_avg(f1, support) AS f1
    FROM classes
    GROUP BY model_name
)"""

CONFUSION_MATRIX = f"""
WITH {_CLASS_METRICS_CTES},
cells AS (
    SELECT model_name, actual.label AS y_true, predicted.label AS y_pred
    FROM labels AS actual JOIN labels AS predicted USING (model_name)
)
SELECT model_name, y_true, y_pred, count(prediction_id) AS n_rows
FROM cells LEFT JOIN decided USING (model_name, y_true, y_pred)
GROUP BY ALL
"""

CLASSIFICATION_METRICS = f"WITH {_CLASS_METRICS_CTES} SELECT * FROM weighted"

CLASSIFICATION_REPORT = f"""
WITH {_CLASS_METRICS_CTES}
SELECT model_name, 'class' AS row_kind, label, precision, recall, f1, support FROM classes
UNION ALL
SELECT model_name, 'macro', 'all', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes
GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', 'all', precision, recall, f1, n_rows FROM weighted
UNION ALL
SELECT model_name, 'accuracy', 'all', accuracy, accuracy, accuracy, n_rows FROM weighted
"""

BINARY_METRICS = f"""
WITH {_CLASS_METRICS_CTES}
SELECT model_name,
       count(*) FILTER (y_true = 'RP' AND y_pred = 'RP') AS tp,
       count(*) FILTER (y_true <> 'RP' AND y_pred = 'RP') AS fp,
       count(*) FILTER (y_true = 'RP' AND y_pred <> 'RP') AS fn,
       count(*) - tp - fp - fn AS tn, avg((y_true = y_pred)::INT) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM decided
GROUP BY model_name
"""

_SCORED_CTE = """
scored AS (
    SELECT model_name, prob_rs, (y_true = 'RS')::INT AS is_positive
    FROM class_predictions
    WHERE y_true IN ('RS', 'RP') AND isfinite(prob_rs)
)"""

ROC_CURVE = f"""
WITH {_SCORED_CTE},
points AS (
    SELECT model_name, row_number() OVER downwards AS point_no, prob_rs AS threshold,
           sum(sum(1 - is_positive)) OVER downwards / sum(sum(1 - is_positive)) OVER model AS fpr,
           sum(sum(is_positive)) OVER downwards / sum(sum(is_positive)) OVER model AS tpr
    FROM scored
    GROUP BY model_name, prob_rs
    WINDOW model AS (PARTITION BY model_name),
           downwards AS (PARTITION BY model_name ORDER BY prob_rs DESC)
    QUALIFY min(min(is_positive)) OVER model < max(max(is_positive)) OVER model
)
FROM points
UNION ALL
SELECT DISTINCT model_name, 0, NULL::DOUBLE, 0, 0 FROM points
"""

# Compute AUC from the positive-class rank sum (Mann-Whitney U), using average ranks for ties.
ROC_AUC = f"""
WITH {_SCORED_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY prob_rs)
              + (count(*) OVER (PARTITION BY model_name, prob_rs) - 1) / 2 AS mean_rank
    FROM scored
)
SELECT model_name, count(*) FILTER (is_positive = 1) AS n_positive,
       count(*) FILTER (is_positive = 0) AS n_negative,
       (sum(mean_rank * is_positive) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM (SELECT DISTINCT model_name FROM class_predictions) LEFT JOIN ranked USING (model_name)
GROUP BY model_name
"""

_FORECAST_ACTUALS_CTES = f"""{HOURLY_MEANS_CTES},
pairs AS (
    SELECT forecast_id, hours.customer_id, model_name, target_at, power_kw AS y_true, y_pred,
           power_kw - y_pred AS residual
    FROM issued_forecasts JOIN hours
      ON hours.customer_id = issued_forecasts.customer_id
     AND hour_at = date_trunc('hour', target_at)
    WHERE isfinite(y_pred)
)"""

_ERROR_METRIC_AGGS = """count(*) AS n_pairs, avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse,
    100 * avg(abs(residual) / (abs(y_true) + 2.220446049250313e-16)) AS mape,
    CASE WHEN n_pairs = 1 THEN NULL
         WHEN max(y_true) - min(y_true) < 1e-9 THEN (mae < 1e-9)::INT
         ELSE 1 - avg(residual ** 2) / var_pop(y_true) END AS r2"""

FORECAST_RESIDUALS = f"WITH {_FORECAST_ACTUALS_CTES} SELECT * FROM pairs"

FORECAST_METRICS = f"""
WITH {_FORECAST_ACTUALS_CTES}
SELECT customer_id, model_name, {_ERROR_METRIC_AGGS} FROM pairs GROUP BY customer_id, model_name
"""

METRIC_SUMMARY = f"""
WITH {_FORECAST_ACTUALS_CTES}
SELECT model_name, unnest(['MAE', 'RMSE', 'MAPE (%)', 'R2']) AS metric,
       unnest([mae, rmse, mape, r2]) AS value
FROM (SELECT model_name, {_ERROR_METRIC_AGGS} FROM pairs GROUP BY model_name)
"""

RESIDUAL_HISTOGRAM = f"""
WITH {_FORECAST_ACTUALS_CTES},
ranges AS (SELECT model_name, min(residual) AS lo, max(residual) AS hi FROM pairs GROUP BY ALL),
counts AS (
    SELECT model_name, count(*) AS n,
           if(hi - lo < 1e-9, 0, least(29, floor(30 * (residual - lo) / (hi - lo) + 1e-9))) AS bin
    FROM pairs JOIN ranges USING (model_name)
    GROUP BY ALL
),
bins AS (SELECT *, unnest(range(30))::INT AS bin FROM ranges)
SELECT model_name, bin, lo + bin * (hi - lo) / 30 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 30 AS bin_high, coalesce(n, 0) AS n_pairs
FROM bins LEFT JOIN counts USING (model_name, bin)
"""

BEST_MODEL = f"""
WITH figures AS (
    SELECT customer_id, model_name, unnest(['mae', 'rmse', 'mape', 'r2']) AS metric,
           unnest([mae, rmse, mape, r2]) AS figure, unnest([mae, rmse, mape, -r2]) AS loss
    FROM ({FORECAST_METRICS})
),
rivals AS (
    SELECT *, min(loss) OVER (PARTITION BY customer_id, metric) AS best
    FROM figures
    WHERE figure IS NOT NULL
)
SELECT customer_id, metric, min(model_name) FILTER (loss - best <= 1e-9 * abs(best)) AS model_name,
       arg_min(figure, rivals.model_name) FILTER (loss - best <= 1e-9 * abs(best)) AS value,
       count(*)::INT AS n_models
FROM rivals
GROUP BY customer_id, metric
"""

MODEL_COMPARISON = f"""
WITH {_CLASS_METRICS_CTES}, {_FORECAST_ACTUALS_CTES},
latest AS (
    SELECT forecast_id FROM issued_forecasts
    QUALIFY issued_at = max(issued_at) OVER (PARTITION BY customer_id, model_name)
),
errors AS (
    SELECT model_name, {_ERROR_METRIC_AGGS} FROM pairs SEMI JOIN latest USING (forecast_id) GROUP BY model_name
)
SELECT 'classification' AS family, model_name, coalesce(n_rows, 0) AS n_scored,
       accuracy, precision, recall, f1
FROM (SELECT DISTINCT model_name FROM class_predictions) LEFT JOIN weighted USING (model_name)
UNION ALL BY NAME
SELECT 'forecasting' AS family, model_name, coalesce(n_pairs, 0) AS n_scored, mae, rmse, r2
FROM (SELECT DISTINCT model_name FROM issued_forecasts) LEFT JOIN errors USING (model_name)
"""
