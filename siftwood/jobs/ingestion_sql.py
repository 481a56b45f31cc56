"""DuckDB SQL equivalents of the ingestion jobs."""

from siftwood.jobs.datasets_sql import (
    ACCEPTED_RECORDS,
    CLAIMS,
    HEADERS,
    INTEGER_PATTERN,
    RECORDS,
    is_date_column_sql,
    parse_upload_sql,
    cast_text_sql,
)
from siftwood.jobs.ingestion import FEEDBACK_FILE, FEEDBACK_SCHEMA

UPLOADED_COLUMNS = f"""(
    WITH headed AS (
        SELECT upload_id, target_col, generate_subscripts(names, 1) - 1 AS position, unnest(names) AS given
        FROM {HEADERS}
    ), named AS (
        SELECT *, if(given = '', 'Unnamed: ' || position, given) AS stem,
               row_number() OVER (PARTITION BY upload_id, stem ORDER BY position) - 1 AS repeats
        FROM headed
    ), cells AS (
        SELECT *, fields[position + 1] AS text FROM named LEFT JOIN {ACCEPTED_RECORDS} USING (upload_id)
    )
    SELECT upload_id, target_col, position::INT AS position, if(repeats = 0, stem, stem || '.' || repeats) column_name,
           CASE count(text) WHEN 0 THEN 'double'
                            WHEN count({cast_text_sql("text", "bigint")}) THEN 'bigint'
                            WHEN count_if(regexp_full_match(text, '{INTEGER_PATTERN}')) THEN 'string'
                            WHEN count({cast_text_sql("text", "double")}) THEN 'double'
                            WHEN count({cast_text_sql("text", "boolean")}) THEN 'boolean'
                            ELSE 'string' END AS data_type,
           count(line_id) AS n_rows, count(line_id) - count(text) AS n_missing, {is_date_column_sql("text")} AS is_date
    FROM cells GROUP BY ALL
)"""

CSV_INFER_SCHEMA = f"SELECT * EXCLUDE (target_col, is_date) FROM {UPLOADED_COLUMNS}"

CSV_SCAN = parse_upload_sql(FEEDBACK_FILE, FEEDBACK_SCHEMA)

CSV_VALIDATE_RECORDS = f"""
SELECT line_id, upload_id, problem, if(problem IN ('overlong', 'short'), len(fields), NULL)::INT AS n_fields,
       expected_fields::INT AS expected_fields
FROM {RECORDS} WHERE problem IS NOT NULL
"""

CSV_EXPORT_ROUND_TRIP = (
    f"SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM {CLAIMS}"
)

COLUMN_ROLES = f"""
WITH marked AS (SELECT *, column_name IN ('Name', 'Ticket', 'Cabin') AS dropped FROM {UPLOADED_COLUMNS})
SELECT upload_id, position, column_name,
       CASE WHEN dropped THEN 'dropped'
            WHEN row_number() OVER preference = 1 THEN 'target'
            WHEN data_type IN ('bigint', 'double') THEN 'numeric'
            WHEN is_date THEN 'date'
            ELSE 'categorical' END AS role
FROM marked
WINDOW preference AS (
    PARTITION BY upload_id
    ORDER BY dropped, column_name IS DISTINCT FROM target_col, column_name <> 'Survived', position DESC
)
"""
