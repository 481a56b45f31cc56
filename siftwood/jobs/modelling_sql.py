"""DuckDB SQL equivalents of the jobs that score and evaluate saved models."""

from siftwood.jobs.datasets import PASSENGER_NUMERIC_COLS, PASSENGER_STRING_COLS
from siftwood.jobs.datasets_sql import (
    CLAIMS,
    PASSENGERS,
    summary_metrics_sql,
    roc_auc_sql,
    score_model_sql,
)
from siftwood.jobs.features import CLAIM_NUMERIC_COLS
from siftwood.jobs.profiling_sql import CLAIM_STRING_COLS

_SCORED_PASSENGERS = score_model_sql(
    "survival", PASSENGERS, PASSENGER_NUMERIC_COLS, PASSENGER_STRING_COLS
)

SAVED_MODEL_SCORE = f"SELECT passenger_id, predicted, probabilities[2] AS probability FROM {_SCORED_PASSENGERS}"

SAVED_MODEL_SCORE_MULTICLASS = f"""
SELECT claim_id, predicted, probabilities FROM {score_model_sql("claims", CLAIMS, CLAIM_NUMERIC_COLS, CLAIM_STRING_COLS)}
"""

SAVED_MODEL_EVALUATE = f"""
WITH tested AS MATERIALIZED (
    SELECT 'survival' AS model_name, survived::VARCHAR AS actual, predicted, round(probabilities[2], 9) AS score
    FROM {_SCORED_PASSENGERS}
)
SELECT *, (SELECT auc FROM {roc_auc_sql("tested", "model_name")}) AS roc_auc
FROM {summary_metrics_sql("tested", "model_name")}
"""
