"""DuckDB SQL equivalents of the profiling jobs."""

from siftwood.jobs.datasets import PASSENGER_STRING_COLS
from siftwood.jobs.datasets_sql import (
    ALL_PASSENGERS,
    CLAIMS,
    DATE_FORMATS,
    parse_date_sql,
    cells,
)

CLAIM_STRING_COLS = "claimant agency channel cover port sailed_on filed_on settled_on synced_at policy_code note".split()

PREVIEW_ROWS = f"""
SELECT (row_number() OVER (ORDER BY passenger_id))::INT AS position, * EXCLUDE (name, ticket, cabin),
       count(*) OVER () AS n_rows, 9 AS n_columns
FROM {ALL_PASSENGERS} QUALIFY position <= 5
"""

MISSING_SUMMARY = f"""
SELECT column_name, n_rows, n_rows - n_present AS n_missing, coalesce(n_missing / nullif(n_rows, 0), 0) missing_share
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM {CLAIMS})
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
"""

HIGH_CARDINALITY = f"""
SELECT table_name, col AS column_name, count(DISTINCT value) AS n_distinct, n_distinct > 50 AS dropped
FROM (
    SELECT 'passengers' AS table_name, * FROM {cells("passengers", PASSENGER_STRING_COLS, "{0}")}
    UNION ALL SELECT 'claims', * FROM {cells("claims", [*CLAIM_STRING_COLS, "insured"], "{0}::VARCHAR")}
) GROUP BY 1, 2
"""

CLASS_COUNTS = """
SELECT table_name, label, count(*) AS n_rows, n_rows / sum(n_rows) OVER whole AS share,
       count(*) OVER whole AS n_classes, n_classes = 2 AS is_binary, min(n_rows) OVER whole >= 2 AS can_stratify
FROM (
    SELECT 'passengers' AS table_name, survived::VARCHAR AS label FROM passengers
    UNION ALL SELECT 'claims', outcome FROM claims
    UNION ALL SELECT 'engine_readings', fault_code::VARCHAR FROM engine_readings
) WHERE label IS NOT NULL GROUP BY 1, 2 WINDOW whole AS (PARTITION BY table_name)
"""

_DATE_MATCH_COUNTS = ", ".join(
    f"count({parse_date_sql('value', fmt)})" for fmt in DATE_FORMATS
)

DATETIME_DETECT = f"""
SELECT col AS column_name, n_present, if(best > 0, {list(DATE_FORMATS)}[list_position(fitting, best)], NULL) best_form,
       n_present - best AS n_unfit, n_present > 0 AND n_unfit = 0 AS is_date
FROM (
    SELECT col, count(value) AS n_present, [{_DATE_MATCH_COUNTS}] AS fitting, list_max(fitting) AS best
    FROM {cells("claims", [*CLAIM_STRING_COLS, "outcome"], "{0}")} GROUP BY 1
)
UNION ALL SELECT 'opened_at', count(opened_at), 'typed', 0, true FROM claims
"""
