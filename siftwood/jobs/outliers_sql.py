"""DuckDB SQL equivalents of the IQR outlier jobs."""

from siftwood.jobs.datasets_sql import SENSOR_VALUES

_FLAGGED_SENSOR_VALUES = f"""(
    SELECT *, value NOT BETWEEN lower_fence - 1e-6 AND upper_fence + 1e-6 AS is_outside
    FROM {SENSOR_VALUES} JOIN (
        SELECT sensor, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
               q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM {SENSOR_VALUES} GROUP BY 1
    ) USING (sensor)
)"""

IQR_FENCES = f"""
SELECT sensor, count(value) AS n_present, q1, q3, lower_fence, upper_fence, count(*) FILTER (is_outside) AS n_outside
FROM {_FLAGGED_SENSOR_VALUES} GROUP BY ALL
"""

OUTLIERS_IQR = f"""
SELECT reading_id, count(*) FILTER (is_outside) = 0 AS kept,
       coalesce(list(sensor ORDER BY sensor) FILTER (is_outside), []) AS outside
FROM {_FLAGGED_SENSOR_VALUES} GROUP BY 1
"""
