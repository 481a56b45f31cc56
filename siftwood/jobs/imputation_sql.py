"""DuckDB SQL equivalents of the imputation jobs."""

from siftwood.jobs.datasets import (
    PASSENGER_NUMERIC_COLS,
    PASSENGER_STRING_COLS,
    SENSOR_COLS,
)
from siftwood.jobs.datasets_sql import (
    BOARDING_MESSAGES,
    PASSENGERS,
    READINGS,
    format_each,
    fill_null_sql,
    impute_mode_sql,
    impute_knn_sql,
)

IMPUTE_MEAN = f"""
WITH training AS {PASSENGERS}
SELECT message_id, {format_each(fill_null_sql("{0}", "(SELECT avg({0}) FROM training)"), PASSENGER_NUMERIC_COLS)} FROM {BOARDING_MESSAGES}
"""

IMPUTE_MEDIAN = f"SELECT reading_id, {format_each('coalesce({0}, median({0}) OVER ()) AS {0}', SENSOR_COLS)} FROM {READINGS}"

IMPUTE_MODE = f"""
SELECT message_id, {", ".join(PASSENGER_STRING_COLS)} FROM {impute_mode_sql(BOARDING_MESSAGES, PASSENGERS, PASSENGER_STRING_COLS)}
"""

IMPUTE_KNN = f"SELECT message_id, {', '.join(PASSENGER_NUMERIC_COLS)} FROM {impute_knn_sql(BOARDING_MESSAGES, 'message_id')}"
