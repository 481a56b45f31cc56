"""DuckDB reference queries for the evaluation jobs."""

from siftwood.jobs.datasets_sql import (
    AS_DOUBLE_TEMPLATE,
    PREDICTIONS,
    binary_scores_sql,
    cells,
    summary_metrics_sql,
    class_metrics_sql,
    roc_auc_sql,
)

_CATEGORICAL_SETTINGS = [
    "imputation_strategy",
    "outlier_method",
    "skew_strategy",
    "cat_encoding",
]
_NUMERIC_SETTINGS = ["variance_threshold", "rfe_n_features", "test_size"]
_SUMMARY_METRIC_COLS = [
    "accuracy",
    "precision_weighted",
    "recall_weighted",
    "f1_weighted",
]

_SUMMARY_METRICS = summary_metrics_sql(PREDICTIONS, "run_id")
_CLASS_METRICS = class_metrics_sql(PREDICTIONS, "run_id")

ACCURACY = f"""
SELECT run_id, count(*) AS n_rows, count(*) FILTER (actual = predicted) AS n_correct, n_correct / n_rows AS accuracy
FROM {PREDICTIONS} WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY 1
"""

WEIGHTED_METRICS = f"SELECT * FROM {_SUMMARY_METRICS}"

CLASSIFICATION_REPORT = f"""
WITH scores AS {_CLASS_METRICS}, metrics AS {_SUMMARY_METRICS}
SELECT run_id, 'class' AS kind, label, precision, recall, f1, support FROM scores
UNION ALL SELECT run_id, 'macro', '', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM scores GROUP BY 1
UNION ALL SELECT run_id, 'weighted', '', precision_weighted, recall_weighted, f1_weighted, n_rows FROM metrics
UNION ALL SELECT run_id, 'accuracy', '', NULL, NULL, accuracy, n_rows FROM metrics
"""

CONFUSION_MATRIX = f"""
WITH labels AS {_CLASS_METRICS}
SELECT run_id, actual, predicted, count(prediction_id) AS n_rows
FROM (SELECT run_id, label AS actual FROM labels)
JOIN (SELECT run_id, label AS predicted FROM labels) USING (run_id)
LEFT JOIN {PREDICTIONS} USING (run_id, actual, predicted)
GROUP BY ALL
"""

ROC_AUC = f"SELECT * FROM {roc_auc_sql(PREDICTIONS, 'run_id')}"

ROC_CURVE = f"""
WITH steps AS (
    SELECT run_id, score, count(*) FILTER (NOT is_positive) AS negatives, count(*) FILTER (is_positive) AS positives
    FROM {binary_scores_sql(PREDICTIONS, "run_id")} GROUP BY ALL
), corners AS (
    SELECT run_id, score, sum(negatives) OVER falling / sum(negatives) OVER whole AS fpr,
           sum(positives) OVER falling / sum(positives) OVER whole AS tpr
    FROM steps WINDOW whole AS (PARTITION BY run_id), falling AS (PARTITION BY run_id ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1
         OR lead([negatives, positives]) OVER falling IS DISTINCT FROM [negatives, positives]
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY score DESC) AS point, score AS threshold, fpr, tpr
FROM corners
UNION ALL SELECT DISTINCT run_id, 0, 'infinity'::DOUBLE, 0, 0 FROM corners
"""

RUN_SETTINGS_VALIDATE = """
SELECT run_id, len(invalid_settings) = 0 AS valid, invalid_settings FROM (
    SELECT run_id, [name FOR name IN [
        if(target_col <> '', NULL, 'target_col'),
        if(imputation_strategy IN ('Mean', 'Median', 'KNN', 'Iterative'), NULL, 'imputation_strategy'),
        if(outlier_method IN ('None', 'IQR', 'IsolationForest'), NULL, 'outlier_method'),
        if(skew_strategy IN ('None', 'Log1p', 'Yeo-Johnson'), NULL, 'skew_strategy'),
        if(cat_encoding IN ('One-Hot', 'Ordinal'), NULL, 'cat_encoding'),
        if(variance_threshold BETWEEN 0 AND 0.2, NULL, 'variance_threshold'),
        if(rfe_n_features BETWEEN 0 AND 50, NULL, 'rfe_n_features'),
        if(test_size BETWEEN 0.1 AND 0.4, NULL, 'test_size')
    ] IF name IS NOT NULL] AS invalid_settings FROM runs
)
"""

RUN_LOG = f"""
WITH metrics AS MATERIALIZED {_SUMMARY_METRICS}
FROM (
    SELECT run_id, col AS name, 'setting' AS kind, value AS text_value, NULL::DOUBLE AS number_value
    FROM {cells("runs", ["target_col", *_CATEGORICAL_SETTINGS], "{0}", "run_id,")}
    UNION ALL SELECT run_id, col, 'setting', NULL, value FROM {cells("runs", _NUMERIC_SETTINGS, AS_DOUBLE_TEMPLATE, "run_id,")}
    UNION ALL SELECT run_id, col, 'metric', NULL, value FROM {cells("metrics", _SUMMARY_METRIC_COLS, "{0}", "run_id,")}
    UNION ALL SELECT run_id, 'roc_auc', 'metric', NULL, auc FROM ({ROC_AUC})
) SEMI JOIN runs USING (run_id)
"""

RUN_REPORT = f"""
WITH reported AS MATERIALIZED (SELECT *, n_rows AS rows_scored FROM runs JOIN {_SUMMARY_METRICS} USING (run_id)),
scores AS MATERIALIZED (FROM {_CLASS_METRICS} SEMI JOIN runs USING (run_id))
SELECT run_id, 'settings' AS section, col AS name, value AS text_value, NULL::DOUBLE AS number_value
FROM {cells("reported", _CATEGORICAL_SETTINGS, "{0}", "run_id,")}
UNION ALL SELECT run_id, 'settings', col, NULL, value FROM {cells("reported", _NUMERIC_SETTINGS, AS_DOUBLE_TEMPLATE, "run_id,")}
UNION ALL SELECT run_id, 'metrics', col, NULL, value
FROM {cells("reported", ["rows_scored", *_SUMMARY_METRIC_COLS], AS_DOUBLE_TEMPLATE, "run_id,")}
UNION ALL SELECT run_id, 'class:' || label, col, NULL, value
FROM {cells("scores", ["precision", "recall", "f1", "support"], AS_DOUBLE_TEMPLATE, "run_id, label,")}
"""

RUN_LEADERBOARD = f"""
SELECT run_id, experiment,
       (row_number() OVER (PARTITION BY experiment ORDER BY round(f1_weighted, 9) DESC, run_id))::INT AS rank,
       {", ".join(_CATEGORICAL_SETTINGS)}, n_rows, accuracy, f1_weighted
FROM runs JOIN {_SUMMARY_METRICS} USING (run_id)
"""
