"""Shared DuckDB SQL fragments for the jobs' reference queries.

The queries use sorts, recursion and pairwise comparisons without regard to cost. They are meant for
validating the jobs on small tables, which must be registered as views under their table names.
"""

from __future__ import annotations

from collections.abc import Iterable

from siftwood.functions.csv_fields import MISSING_TOKENS
from siftwood.jobs.datasets import PASSENGER_NUMERIC_COLS, SENSOR_COLS

# Cast to double, mapping NaN to null. Casts via VARCHAR because ``isnan`` can miss NaN in a Parquet scan.
AS_DOUBLE_TEMPLATE = "nullif({0}::VARCHAR, 'nan')::DOUBLE"


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.replace("{0}", name) for name in names)


def nan_to_null_sql(table: str, columns: Iterable[str]) -> str:
    return f"(SELECT * REPLACE ({format_each(AS_DOUBLE_TEMPLATE + ' AS {0}', columns)}) FROM {table})"


def cells(
    table: str, columns: list[str], value_template: str, id_cols_sql: str = ""
) -> str:
    """Build SQL that unpivots columns into rows of ``col`` (name), ``col_no`` (index) and ``value``."""
    selects = [
        f"SELECT {id_cols_sql} '{name}' AS col, {index} AS col_no, {format_each(value_template, [name])} AS value FROM {table}"
        for index, name in enumerate(columns)
    ]
    return f"({' UNION ALL '.join(selects)})"


def within_iqr_fences_sql(train_table: str, columns: Iterable[str]) -> str:
    """Build a predicate that checks a row against the IQR bounds computed from ``train_table``."""
    quartiles = f"(SELECT quantile_cont({{0}}::DOUBLE, 0.25) q1, quantile_cont({{0}}::DOUBLE, 0.75) q3 FROM {train_table})"
    lower = f"(SELECT q1 - 1.5 * (q3 - q1) - 1e-6 FROM {quartiles})"
    upper = f"(SELECT q3 + 1.5 * (q3 - q1) + 1e-6 FROM {quartiles})"
    return format_each(
        f"coalesce({{0}}::DOUBLE BETWEEN {lower} AND {upper}, true)", columns, " AND "
    )


def mode(table: str, column: str) -> str:
    return f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def fill_null_sql(column: str, fill_value: str) -> str:
    return (
        f"if({fill_value} IS NULL, NULL, coalesce({column}, {fill_value})) AS {column}"
    )


def impute_mode_sql(table: str, train_table: str, columns: Iterable[str]) -> str:
    fill_exprs = ", ".join(
        fill_null_sql(name, mode(train_table, name)) for name in columns
    )
    return f"(SELECT * REPLACE ({fill_exprs}) FROM {table})"


# Maps each date format to a full-match regex and a strptime format.
DATE_FORMATS = {
    "yyyy-MM-dd": (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    "yyyy-MM-dd HH:mm:ss": (r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
    "M/d/yyyy": (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
}


def parse_date_sql(expr: str, date_format: str) -> str:
    pattern, strptime_format = DATE_FORMATS[date_format]
    return f"if(regexp_full_match({expr}, '{pattern}'), try_strptime(replace({expr}, 'T', ' '), '{strptime_format}'), NULL)"


def date_parts_sql(prefix: str, date_expr: str) -> str:
    return format_each(
        f"{{0}}({date_expr})::INT AS {prefix}_{{0}}", ["year", "month", "day"]
    )


def is_date_column_sql(expr: str) -> str:
    """Build an aggregate that is true if non-null values exist and all parse with the same date format."""
    parsed_counts = ", ".join(
        f"count({parse_date_sql(expr, date_format)})" for date_format in DATE_FORMATS
    )
    return f"(count({expr}) > 0 AND count({expr}) = greatest({parsed_counts}))"


ALL_PASSENGERS = nan_to_null_sql("passengers", ["age", "fare"])
PASSENGERS = f"(SELECT DISTINCT * FROM {ALL_PASSENGERS})"
LABELLED_PASSENGERS = f"(SELECT * FROM {PASSENGERS} WHERE survived IS NOT NULL)"
BOARDING_MESSAGES = (
    f"(SELECT DISTINCT * FROM {nan_to_null_sql('boardings', ['age', 'fare'])})"
)
CLAIMS = nan_to_null_sql("claims", ["amount", "receipts", "balance", "reserve"])
READINGS = nan_to_null_sql("engine_readings", SENSOR_COLS)
SENSOR_VALUES = f"(FROM {READINGS} UNPIVOT INCLUDE NULLS (value FOR sensor IN ({', '.join(SENSOR_COLS)})))"
PREDICTIONS = (
    f"(SELECT DISTINCT * FROM {nan_to_null_sql('run_predictions', ['score'])})"
)

CLAIM_DATE_PARTS = ", ".join(
    [
        date_parts_sql("sailed_on", parse_date_sql("sailed_on", "yyyy-MM-dd")),
        date_parts_sql("filed_on", parse_date_sql("filed_on", "M/d/yyyy")),
        date_parts_sql("opened_at", "opened_at"),
    ]
)

_QUOTED_FIELD = '"(?:[^"]|"")*"'
_FIELD = f'(?:{_QUOTED_FIELD}|[^",][^,]*|)'


def _fields(record: str) -> str:
    return f"""[
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || {record}, ',({_QUOTED_FIELD}|[^,]*)', 1)
    ]"""


HEADERS = f"(SELECT *, {_fields('header')} AS names FROM uploads)"
RECORDS = f"""(
    SELECT line_id, upload_id, file_name, len(names) AS expected_fields,
           [if(text IN {MISSING_TOKENS}, NULL, text) FOR text IN {_fields("line")}] AS fields,
           CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
                WHEN NOT regexp_full_match(line, '{_FIELD}(?:,{_FIELD})*') THEN 'misquoted'
                WHEN len(fields) > len(names) THEN 'overlong'
                WHEN len(fields) < len(names) THEN 'short' END AS problem
    FROM upload_lines JOIN {HEADERS} USING (upload_id)
)"""
ACCEPTED_RECORDS = (
    f"(SELECT * FROM {RECORDS} WHERE coalesce(problem, 'short') = 'short')"
)

INTEGER_PATTERN = " *[+-]?[0-9]+ *"
_VALUE_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "double": r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *",
    "boolean": "(?i)true|false",
    "string": "(?s).*",
}


def cast_text_sql(expr: str, type_name: str) -> str:
    cast_expr = f"if(regexp_full_match({expr}, '{_VALUE_PATTERNS[type_name]}'), try_cast({expr} AS {type_name}), NULL)"
    return (
        f"if(isfinite({cast_expr}), {cast_expr}, NULL)"
        if type_name == "double"
        else cast_expr
    )


def parse_upload_sql(file_name: str, schema: str) -> str:
    """Build SQL that casts an upload's accepted records to the given schema."""
    fields = enumerate((field.split() for field in schema.split(",")), start=1)
    select_list = ", ".join(
        f"{cast_text_sql(f'fields[{index}]', type_name)} AS {name}"
        for index, (name, type_name) in fields
    )
    return (
        f"SELECT {select_list} FROM {ACCEPTED_RECORDS} WHERE file_name = '{file_name}'"
    )


def impute_knn_sql(table: str, key: str) -> str:
    """Build SQL that imputes the numeric passenger columns from the five nearest neighbours among all passengers."""
    squared_distance = format_each(
        "coalesce(pow(r.{0} - d.{0}, 2), 0)", PASSENGER_NUMERIC_COLS, " + "
    )
    n_shared_cols = format_each(
        "(r.{0} - d.{0} IS NOT NULL)::INT", PASSENGER_NUMERIC_COLS, " + "
    )
    neighbour_join = f"""LEFT JOIN (
        SELECT r.{key},
               list_avg(min_by(d.{{0}}, (round(5 / ({n_shared_cols}) * ({squared_distance}), 6), d.passenger_id), 5)) AS near_{{0}}
        FROM {table} r JOIN {PASSENGERS} d ON {n_shared_cols} > 0
        WHERE r.{{0}} IS NULL AND d.{{0}} IS NOT NULL GROUP BY 1
    ) USING ({key})"""
    fill_template = (
        f"coalesce({{0}}, near_{{0}}, (SELECT avg({{0}}) FROM {PASSENGERS})) AS {{0}}"
    )
    return f"(SELECT * REPLACE ({format_each(fill_template, PASSENGER_NUMERIC_COLS)}) FROM {table} {format_each(neighbour_join, PASSENGER_NUMERIC_COLS, ' ')})"


def score_model_sql(
    model_name: str,
    table: str,
    numeric_cols: Iterable[str],
    categorical_cols: Iterable[str],
) -> str:
    """Build SQL that traverses every tree of a stored model to add ``probabilities`` and ``predicted``."""
    when_template = "WHEN '{0}' THEN {0}"
    numeric_expr = f"coalesce(CASE source_column {format_each(when_template + '::DOUBLE', numeric_cols, ' ')} END, fill_number)"
    category_expr = f"coalesce(CASE source_column {format_each(when_template, categorical_cols, ' ')} END, fill_text)"
    return f"""(
        WITH RECURSIVE model AS (FROM saved_models WHERE model_name = '{model_name}'),
        nodes AS (FROM forest_nodes SEMI JOIN model USING (model_id)),
        numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {table}),
        inputs AS MATERIALIZED (
            SELECT row_no, feature_no,
                   CASE kind WHEN 'indicator' THEN ({category_expr} = category)::DOUBLE
                             WHEN 'log' THEN (ln(1 + greatest({numeric_expr}, 0)) - center) / spread
                             ELSE ({numeric_expr} - center) / spread END AS value
            FROM numbered, (FROM model_features SEMI JOIN model USING (model_id))
        ),
        walk AS (
            SELECT row_no, tree_no, node_no FROM numbered, nodes WHERE node_no = 0
            UNION ALL
            SELECT row_no, tree_no, if(value <= threshold, left_no, right_no)
            FROM walk JOIN nodes USING (tree_no, node_no) JOIN inputs USING (row_no, feature_no)
        ),
        leaves AS (
            SELECT tree_no, node_no, unnest(classes) AS label, unnest(class_counts) / list_sum(class_counts) AS share
            FROM nodes, model WHERE feature_no = -1
        ),
        votes AS (
            SELECT row_no, label, avg(share) AS share FROM walk JOIN leaves USING (tree_no, node_no) GROUP BY ALL
        )
        FROM numbered JOIN (
            SELECT row_no, list(share ORDER BY label) AS probabilities,
                   first(label ORDER BY round(share, 12) DESC, label) AS predicted
            FROM votes GROUP BY 1
        ) USING (row_no)
    )"""


def class_metrics_sql(table: str, group_by: str) -> str:
    return f"""(
        SELECT {group_by}, label, count(*) FILTER (actual = label) AS support,
               count(*) FILTER (actual = predicted) AS correct,
               coalesce(correct / nullif(count(*) FILTER (predicted = label), 0), 0) AS precision,
               coalesce(correct / nullif(support, 0), 0) AS recall,
               coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
        FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS label FROM {table})
        WHERE actual IS NOT NULL AND predicted IS NOT NULL
        GROUP BY {group_by}, label
    )"""


def summary_metrics_sql(table: str, group_by: str) -> str:
    weighted_metrics = format_each(
        "sum({0} * support) / sum(support) AS {0}_weighted",
        ["precision", "recall", "f1"],
    )
    return f"""(
        SELECT {group_by}, sum(support)::BIGINT AS n_rows, sum(correct) / sum(support) AS accuracy, {weighted_metrics}
        FROM {class_metrics_sql(table, group_by)} GROUP BY {group_by}
    )"""


def binary_scores_sql(table: str, group_by: str) -> str:
    return f"""(
        SELECT {group_by}, score, max(actual) OVER whole AS positive_label, actual = positive_label AS is_positive
        FROM {table} WHERE actual IS NOT NULL AND score IS NOT NULL
        WINDOW whole AS (PARTITION BY {group_by}) QUALIFY count(DISTINCT actual) OVER whole = 2
    )"""


def roc_auc_sql(table: str, group_by: str) -> str:
    """Build SQL that computes ROC AUC with the Mann-Whitney rank-sum formula."""
    return f"""(
        SELECT {group_by}, positive_label, count(*) FILTER (is_positive) AS n_positive, count(*) - n_positive AS n_negative,
               (sum(mid_rank) FILTER (is_positive) / n_positive - (n_positive + 1) / 2) / n_negative AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                      + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
            FROM {binary_scores_sql(table, group_by)}
        ) GROUP BY {group_by}, positive_label
    )"""
