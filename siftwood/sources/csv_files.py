"""Read and write UTF-8 CSV files. A path may be a file or a directory, and every file must start with the header."""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StructType

from siftwood.functions.columns import display_name
from siftwood.functions.csv_fields import MISSING_TOKENS, normalize_header_names
from siftwood.operators.cleaning import nan_to_null
from siftwood.sources.csv_framing import frame_records, read_lines
from siftwood.sources.csv_records import (
    get_accepted_records,
    validate_records,
    infer_schema,
    cast_records,
    get_rejected_records,
)
from siftwood.sources.files import Location
from siftwood.sources.workspace import ScratchScope, materialise

_WRITE_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def parse_header(header: str) -> list[str]:
    """Parse a header record into column names."""
    return normalize_header_names(next(csv.reader([header])) or [""])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    missing: Sequence[str] = MISSING_TOKENS,
    quarantine: str | None = None,
) -> DataFrame:
    """Read the accepted CSV records into a typed DataFrame.

    ``schema`` is applied by position. If omitted, names come from the header and types are inferred
    from all records. Records with too many fields or invalid quoting are written to ``quarantine``, if set.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if schema is None or quarantine:
        with ScratchScope(spark) as scope:
            records_df = scope.keep(
                materialise(frame_records(read_lines(spark.read, path)))
            )
    else:
        records_df = frame_records(read_lines(spark.read, path))
    names = _read_common_header(records_df, path) if schema is None else schema.names

    validated_df = validate_records(
        records_df.filter("not opens_file").drop("opens_file"), len(names)
    )
    if quarantine:
        get_rejected_records(validated_df).write.parquet(quarantine)
    accepted_df = get_accepted_records(validated_df)
    if schema is None:
        return cast_records(
            accepted_df,
            infer_schema(accepted_df, names, missing),
            missing=missing,
            inferred=True,
        )
    return cast_records(accepted_df, schema, missing=missing)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV. Lossless, except that null, NaN and empty strings all become empty fields."""
    names = [display_name(name) for name in rows.columns]
    rows = nan_to_null(rows)
    if len({name.lower() for name in names}) == len(names):
        rows.toDF(*names).write.options(**_WRITE_OPTIONS).csv(path, header=True)
        return
    # Spark's CSV writer rejects column names that differ only in case.
    header = io.StringIO()
    csv.writer(header).writerow(names)
    records_df = rows.select(to_csv(struct("*"), _WRITE_OPTIONS).alias("line"))
    write_records(records_df, header.getvalue().removesuffix("\r\n"), path)


def write_records(records_df: DataFrame, header: str, path: str) -> None:
    """Write each ``line`` verbatim, with one file per partition and the header at the start of each file."""
    # The lower 33 bits of this ID are the row number within the partition.
    is_first_row = monotonically_increasing_id() % (1 << 33) == 0
    line_with_header = when(
        is_first_row, concat(lit(f"{header}\r\n"), "line")
    ).otherwise(col("line"))
    records_df.select(line_with_header).write.option("maxRecordsPerFile", 0).text(
        path, lineSep="\r\n"
    )
    if not (output_dir := Location(records_df.sparkSession, path)).size():
        (output_dir / "header.csv").write_text(f"{header}\r\n")


def _read_common_header(records_df: DataFrame, path: str) -> list[str]:
    headers = records_df.filter("opens_file").select("line").distinct().take(2)
    if len(headers) != 1:
        raise ValueError(
            f"The CSV files at {path} must share one header, but have {'several' if headers else 'none'}"
        )
    return parse_header(headers[0].line)
