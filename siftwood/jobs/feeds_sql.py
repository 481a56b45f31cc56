"""DuckDB reference queries that compute each incremental job's final result in a single batch."""

from siftwood.jobs.datasets import (
    PASSENGER_DETAIL_COLS,
    PASSENGER_NUMERIC_COLS,
    PASSENGER_STRING_COLS,
)
from siftwood.jobs.datasets_sql import (
    LABELLED_PASSENGERS,
    BOARDING_MESSAGES,
    PASSENGERS,
    PREDICTIONS,
    SENSOR_VALUES,
    cells,
    date_parts_sql,
    parse_upload_sql,
    format_each,
    summary_metrics_sql,
    within_iqr_fences_sql,
    score_model_sql,
)
from siftwood.jobs.feeds import MANIFEST_SCHEMA

_LATEST_MESSAGES = f"""(
    FROM {BOARDING_MESSAGES} QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY sent_at DESC, message_id DESC) = 1
)"""

MANIFEST_UPSERT = f"""
SELECT passenger_id, survived, {format_each("if(message_id IS NULL, p.{0}, m.{0}) AS {0}", PASSENGER_DETAIL_COLS)}, message_id
FROM {PASSENGERS} p FULL JOIN {_LATEST_MESSAGES} m USING (passenger_id)
"""

STREAM_CSV_INGEST = parse_upload_sql("manifest.csv", MANIFEST_SCHEMA)

STREAM_CLEAN = f"""
WITH labelled AS {LABELLED_PASSENGERS}
SELECT * EXCLUDE (name, ticket, cabin, received_at, sent_at), {date_parts_sql("sent_at", "sent_at")}
FROM {BOARDING_MESSAGES} WHERE {within_iqr_fences_sql("labelled", PASSENGER_NUMERIC_COLS)}
"""

STREAM_SCORE_UPSERT = f"""
SELECT passenger_id, message_id, sent_at, probabilities[2] AS probability, predicted
FROM {score_model_sql("survival", _LATEST_MESSAGES, PASSENGER_NUMERIC_COLS, PASSENGER_STRING_COLS)}
"""

STREAM_MISSING_SUMMARY = f"""
SELECT sent_at::DATE AS sent_on, col AS column_name, count(*) AS n_rows, count(*) FILTER (value) AS n_missing,
       n_missing / n_rows AS missing_share
FROM {cells(BOARDING_MESSAGES, PASSENGER_DETAIL_COLS, "{0} IS NULL", "sent_at,")} GROUP BY 1, 2
"""

STREAM_FIT_STATISTICS = f"""
SELECT sensor, count(*) AS n_rows, count(value) AS n_present, avg(value) AS mean,
       if(min(value) = max(value), 1, stddev_pop(coalesce(value, fill))) AS spread
FROM (SELECT *, avg(value) OVER (PARTITION BY sensor) AS fill FROM {SENSOR_VALUES}) GROUP BY 1
"""

STREAM_RUN_METRICS = f"""
WITH daily AS (SELECT *, logged_at::DATE AS logged_on FROM {PREDICTIONS})
SELECT * FROM {summary_metrics_sql("daily", "run_id, logged_on")}
"""
