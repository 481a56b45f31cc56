"""DuckDB reference queries for the feature engineering jobs."""

from siftwood.jobs.datasets import (
    CLAIM_DATE_FORMATS,
    PASSENGER_CATEGORICAL_COLS,
    PASSENGER_NUMERIC_COLS,
    PASSENGER_STRING_COLS,
    SENSOR_COLS,
)
from siftwood.jobs.datasets_sql import (
    CLAIMS,
    DATE_FORMATS,
    BOARDING_MESSAGES,
    PASSENGERS,
    READINGS,
    is_date_column_sql,
    parse_date_sql,
    cells,
    format_each,
    impute_mode_sql,
    impute_knn_sql,
)
from siftwood.jobs.features import CLAIM_CATEGORICAL_COLS, CLAIM_NUMERIC_COLS

_Z_SCORE = "if(min({0}) OVER () = max({0}) OVER (), {0} - {0}, ({0} - favg({0}) OVER ()) / stddev_pop({0}) OVER ())"
_CATEGORY_AS_STRING = "if(typeof({0}) = 'BOOLEAN', upper(left({0}::VARCHAR, 1)) || substr({0}::VARCHAR, 2), {0}::VARCHAR)"
_CLAIM_NON_NUMERIC_COLS = [
    "agency",
    *CLAIM_CATEGORICAL_COLS,
    *CLAIM_DATE_FORMATS,
    "settled_on",
    "synced_at",
    "policy_code",
]


def _vocabulary_sql(columns: list[str]) -> str:
    """Build SQL that lists the manifest's categories with a per-column index (``code``) and global index (``slot``)."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY col ORDER BY category) - 1 AS code,
               row_number() OVER (ORDER BY col_no, category) - 1 AS slot
        FROM (SELECT DISTINCT col, col_no, value AS category FROM {cells(PASSENGERS, columns, "{0}")})
        WHERE category IS NOT NULL
    )"""


def _unpivot_messages_sql(columns: list[str]) -> str:
    return cells(
        impute_mode_sql(BOARDING_MESSAGES, PASSENGERS, columns),
        columns,
        "{0}",
        "message_id,",
    )


def _indicator_variances_sql(unpivoted_table: str) -> str:
    """Build SQL that computes the one-hot indicator variance per column and category after mode imputation."""
    return f"""(
        SELECT col, col_no, value, count(*) / sum(count(*)) OVER (PARTITION BY col) AS p, p * (1 - p) AS variance
        FROM (
            SELECT col, col_no, coalesce(value, commonest) AS value FROM {unpivoted_table} JOIN (
                SELECT col, value AS commonest FROM {unpivoted_table} WHERE value IS NOT NULL GROUP BY 1, 2
                QUALIFY row_number() OVER (PARTITION BY col ORDER BY count(*) DESC, value) = 1
            ) USING (col)
        ) GROUP BY 1, 2, 3
    )"""


SKEW_LOG1P = f"""
SELECT passenger_id, {format_each("ln(1 + if({0} < 0, 0, {0})) AS {0}", PASSENGER_NUMERIC_COLS)} FROM {PASSENGERS}
"""

STANDARD_SCALE = f"SELECT reading_id, {format_each(_Z_SCORE + ' AS {0}', SENSOR_COLS)} FROM {READINGS}"

ENCODE_ONE_HOT = f"""
SELECT message_id, list((value = category)::INT ORDER BY slot) AS indicators,
       coalesce(list(col || '_' || category ORDER BY slot) FILTER (value = category), []) AS active
FROM {_unpivot_messages_sql(PASSENGER_CATEGORICAL_COLS)} JOIN {_vocabulary_sql(PASSENGER_CATEGORICAL_COLS)} USING (col) GROUP BY 1
"""

ENCODE_ONE_HOT_HIGH_CARDINALITY = f"""
WITH slots AS {_vocabulary_sql(PASSENGER_STRING_COLS)}
SELECT message_id, (SELECT count(*) FROM slots) AS width,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS positions
FROM {_unpivot_messages_sql(PASSENGER_STRING_COLS)} c LEFT JOIN slots s ON c.col = s.col AND value = category GROUP BY 1
"""

_ORDINAL_COLS = ["sex", "cabin", "embarked"]

ENCODE_ORDINAL = f"""
SELECT message_id, {format_each("coalesce(max(code) FILTER (c.col = '{0}'), -1) AS {0}_code", _ORDINAL_COLS)}
FROM {_unpivot_messages_sql(_ORDINAL_COLS)} c LEFT JOIN {_vocabulary_sql(_ORDINAL_COLS)} s ON c.col = s.col AND value = category GROUP BY 1
"""

_MEAN_FILLED_Z_SCORE = """coalesce({0} - (SELECT avg({0}) FROM training), 0)
    / (SELECT if(min({0}) = max({0}), 1, sqrt(var_pop({0}) * count({0}) / count(*))) FROM training)"""

ASSEMBLE_FEATURES = f"""
WITH training AS {PASSENGERS}
SELECT message_id, [z FOR z IN z_scores IF z IS NOT NULL] || indicators::DOUBLE[] AS features
FROM (SELECT message_id, [{format_each(_MEAN_FILLED_Z_SCORE, PASSENGER_NUMERIC_COLS)}] AS z_scores FROM {BOARDING_MESSAGES})
JOIN ({ENCODE_ONE_HOT}) USING (message_id)
"""

PREPARE_FEATURES_KNN = f"""
WITH logged AS MATERIALIZED (
    SELECT * REPLACE ({format_each("ln(1 + greatest({0}, 0)) AS {0}", PASSENGER_NUMERIC_COLS)})
    FROM {impute_mode_sql(impute_knn_sql(PASSENGERS, "passenger_id"), PASSENGERS, PASSENGER_CATEGORICAL_COLS)}
), candidates AS (
    SELECT passenger_id, col_no AS slot, value FROM {cells("logged", PASSENGER_NUMERIC_COLS, _Z_SCORE, "passenger_id,")}
    UNION ALL
    SELECT passenger_id, 5 + slot, (value = category)::DOUBLE
    FROM {cells("logged", PASSENGER_CATEGORICAL_COLS, "{0}", "passenger_id,")} JOIN {_vocabulary_sql(PASSENGER_CATEGORICAL_COLS)} USING (col)
)
SELECT passenger_id, list(value ORDER BY slot) AS features
FROM (FROM candidates QUALIFY var_pop(value) OVER (PARTITION BY slot) > 0.17) GROUP BY 1
"""

SELECT_VARIANCE = f"""
SELECT *, variance > 0.17 AS kept FROM (
    SELECT col AS feature, (min(value) < max(value))::DOUBLE AS variance
    FROM {cells(CLAIMS, CLAIM_NUMERIC_COLS, "{0}::DOUBLE")} WHERE value IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT col || '_' || value, variance FROM {_indicator_variances_sql(cells("claims", CLAIM_CATEGORICAL_COLS, _CATEGORY_AS_STRING))}
)
"""

FEATURE_NAMES = f"""
WITH others AS MATERIALIZED (
    FROM {cells("(SELECT * REPLACE (opened_at::DATE AS opened_at) FROM claims)", _CLAIM_NON_NUMERIC_COLS, _CATEGORY_AS_STRING)}
), date_columns AS (
    SELECT col FROM others GROUP BY 1 HAVING {is_date_column_sql("value")}
), dates AS (
    SELECT *, coalesce({", ".join(parse_date_sql("value", date_format) for date_format in DATE_FORMATS)}) AS date
    FROM others SEMI JOIN date_columns USING (col)
), numbers AS (
    SELECT 0 AS block, col_no, col, col AS feature, value FROM {cells(CLAIMS, CLAIM_NUMERIC_COLS, "{0}::DOUBLE")}
    UNION ALL
    SELECT 1, 3 * col_no + unnest([0, 1, 2]), col, col || unnest(['_year', '_month', '_day']),
           unnest([year(date), month(date), day(date)])
    FROM dates
), candidates AS (
    SELECT block, col_no, col, feature, min(value) < max(value) AS kept FROM numbers WHERE value NOTNULL GROUP BY ALL
    UNION ALL
    SELECT 2, col_no, col, col || '_' || value, variance > 0.01
    FROM {_indicator_variances_sql("(FROM others ANTI JOIN date_columns USING (col))")}
)
SELECT (row_number() OVER (ORDER BY encoded_position) - 1)::INT AS position, encoded_position, feature,
       col AS source_column
FROM (SELECT *, row_number() OVER (ORDER BY block, col_no, feature) - 1 AS encoded_position FROM candidates) WHERE kept
"""
