"""DuckDB SQL equivalents of the cleaning jobs."""

from siftwood.jobs.datasets import (
    CLAIM_DATE_FORMATS,
    CLAIM_ROLES,
    PASSENGER_NUMERIC_COLS,
)
from siftwood.jobs.datasets_sql import (
    ACCEPTED_RECORDS,
    ALL_PASSENGERS,
    CLAIM_DATE_PARTS,
    CLAIMS,
    DATE_FORMATS,
    LABELLED_PASSENGERS,
    READINGS,
    is_date_column_sql,
    parse_date_sql,
    cells,
    within_iqr_fences_sql,
)
from siftwood.jobs.features import CLAIM_CATEGORICAL_COLS, CLAIM_NUMERIC_COLS
from siftwood.jobs.ingestion_sql import COLUMN_ROLES, UPLOADED_COLUMNS
from siftwood.jobs.profiling_sql import CLAIM_STRING_COLS

_CALENDAR_FIELDS = [
    f"{name}_{part}" for name in CLAIM_DATE_FORMATS for part in ("year", "month", "day")
]
_ANY_DATE = (
    f"coalesce({', '.join(parse_date_sql('value', fmt) for fmt in DATE_FORMATS)})"
)


def _iqr_outliers_sql(table: str, partition_by: str) -> str:
    """Build a subquery for the rows of a long-format table whose ``number`` is outside their partition's IQR fences."""
    return f"""(
        SELECT *, quantile_cont(number, 0.25) OVER whole AS q1, quantile_cont(number, 0.75) OVER whole AS q3
        FROM {table} WINDOW whole AS (PARTITION BY {partition_by})
        QUALIFY number NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-6 AND q3 + 1.5 * (q3 - q1) + 1e-6
    )"""


DROP_FREE_TEXT = f"SELECT * EXCLUDE (name, ticket, cabin) FROM {ALL_PASSENGERS}"

DROP_UNLABELLED = f"SELECT * FROM {ALL_PASSENGERS} WHERE survived IS NOT NULL"

ARRANGE_FOR_TRAINING = f"""
SELECT claim_id, {", ".join(CLAIM_NUMERIC_COLS)}, {CLAIM_DATE_PARTS}, {", ".join(CLAIM_CATEGORICAL_COLS)}, outcome FROM {CLAIMS}
"""

DROP_DUPLICATES = (
    f"SELECT * EXCLUDE (claimant, note), count(*) AS copies FROM {CLAIMS} GROUP BY ALL"
)

COMPLETE_CASES = f"SELECT * FROM {READINGS} WHERE COLUMNS(*) IS NOT NULL"

DATETIME_EXPAND = f"SELECT * EXCLUDE ({', '.join(CLAIM_DATE_FORMATS)}), {CLAIM_DATE_PARTS} FROM {CLAIMS}"

CLEAN_AND_EXPORT = f"""
WITH labelled AS {LABELLED_PASSENGERS}
SELECT * EXCLUDE (name, ticket, cabin) FROM labelled WHERE {within_iqr_fences_sql("labelled", PASSENGER_NUMERIC_COLS)}
"""

CLEAN_WITH_DATES = f"""
WITH expanded AS MATERIALIZED (
    SELECT * EXCLUDE ({", ".join(CLAIM_DATE_FORMATS)}), {CLAIM_DATE_PARTS}
    FROM (SELECT DISTINCT * EXCLUDE ({", ".join(CLAIM_ROLES["drop_columns"])}) FROM {CLAIMS})
    WHERE outcome IS NOT NULL
)
SELECT * FROM expanded WHERE {within_iqr_fences_sql("expanded", [*CLAIM_NUMERIC_COLS, *_CALENDAR_FIELDS])}
"""

CLEANING_SUMMARY = f"""
WITH deduplicated AS (SELECT DISTINCT * EXCLUDE (claimant, note) FROM {CLAIMS}),
labelled AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM deduplicated WHERE outcome IS NOT NULL),
texts AS {cells("labelled", CLAIM_STRING_COLS[1:-1], "{0}", "row_no,")},
date_columns AS (SELECT col FROM texts GROUP BY 1 HAVING {is_date_column_sql("value")}),
dates AS (
    SELECT row_no, col, {_ANY_DATE} AS date FROM texts SEMI JOIN date_columns USING (col)
    UNION ALL SELECT row_no, 'opened_at', opened_at FROM labelled
), numbers AS (
    SELECT row_no, col, 0 AS part, value AS number FROM {cells("labelled", CLAIM_NUMERIC_COLS, "{0}::DOUBLE", "row_no,")}
    UNION ALL SELECT row_no, col, unnest([1, 2, 3]), unnest([year(date), month(date), day(date)]) FROM dates
), sizes AS (
    SELECT (SELECT count(*) FROM claims) AS n_raw, (SELECT count(*) FROM deduplicated) AS n_distinct,
           (SELECT count(*) FROM labelled) AS n_labelled, (SELECT 23 + 2 * count(*) FROM date_columns) AS width,
           (SELECT count(DISTINCT row_no) FROM {_iqr_outliers_sql("numbers", "col, part")}) AS n_outliers
), stages AS (
    SELECT unnest([0, 1, 2, 3, 4, 5]) AS step,
           unnest(['raw', 'columns_dropped', 'deduplicated', 'labelled', 'dates_expanded', 'outliers_removed']) stage,
           unnest([n_raw, n_raw, n_distinct, n_labelled, n_labelled, n_labelled - n_outliers]) AS n_rows,
           unnest([23, 21, 21, 21, width, width])::INT AS n_columns
    FROM sizes
)
SELECT *, coalesce(lag(n_rows) OVER (ORDER BY step) - n_rows, 0) AS n_removed FROM stages
"""

CLEAN_ALL_UPLOADS = f"""
WITH kept AS MATERIALIZED (
    FROM ({COLUMN_ROLES}) JOIN {UPLOADED_COLUMNS} USING (upload_id, position, column_name) WHERE role <> 'dropped'
), cells AS MATERIALIZED (
    SELECT upload_id, line_id, position, role, data_type, fields[position + 1] AS value,
           CASE data_type WHEN 'bigint' THEN value::BIGINT::VARCHAR WHEN 'double' THEN (value::DOUBLE + 0)::VARCHAR
                          WHEN 'boolean' THEN lower(value) ELSE value END AS meaning
    FROM kept JOIN {ACCEPTED_RECORDS} USING (upload_id)
), deduplicated AS MATERIALIZED (
    SELECT upload_id, meanings, has_label, min(line_id) AS line_id
    FROM (
        SELECT upload_id, line_id, list(meaning ORDER BY position) AS meanings,
               bool_or(role = 'target' AND value IS NOT NULL) AS has_label
        FROM cells GROUP BY ALL
    ) GROUP BY ALL
), features AS MATERIALIZED (
    FROM cells SEMI JOIN (FROM deduplicated WHERE has_label) USING (line_id) WHERE role <> 'target'
), date_columns AS (
    SELECT upload_id, position, ['_year', '_month', '_day'] AS parts
    FROM features GROUP BY 1, 2 HAVING {is_date_column_sql("value")}
), numbers AS (
    SELECT upload_id, line_id, position, '' AS part, try_cast(value AS DOUBLE) AS number
    FROM features WHERE data_type IN ('bigint', 'double')
    UNION ALL
    SELECT upload_id, line_id, position, unnest(parts), unnest([year(date), month(date), day(date)])
    FROM (SELECT *, {_ANY_DATE} AS date FROM features JOIN date_columns USING (upload_id, position))
), files AS (
    SELECT upload_id, max(column_name) FILTER (role = 'target') AS target, max(n_rows) AS rows_read,
           flatten(list([column_name || part FOR part IN coalesce(parts, [''])] ORDER BY parts NOTNULL, position)) names
    FROM kept LEFT JOIN date_columns USING (upload_id, position) GROUP BY 1
), condemned AS {_iqr_outliers_sql("numbers", "upload_id, position, part")}
SELECT upload_id, target, rows_read,
       rows_read - n_distinct AS duplicates, n_distinct - n_labelled AS unlabelled,
       outliers, n_labelled - outliers AS rows_left, names AS column_names
FROM (
    SELECT *, (SELECT count(*) FROM deduplicated d WHERE d.upload_id = f.upload_id) AS n_distinct,
           (SELECT count(*) FROM deduplicated d WHERE d.upload_id = f.upload_id AND has_label) AS n_labelled,
           (SELECT count(DISTINCT line_id) FROM condemned c WHERE c.upload_id = f.upload_id) AS outliers
    FROM files f
)
"""
