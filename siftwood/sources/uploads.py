"""CSV uploads stored in two tables: ``uploads`` (one row per file) and ``upload_lines`` (one row per record)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, posexplode, size

from siftwood.operators.cleaning import choose_target
from siftwood.operators.frames import create_local_df, spread
from siftwood.sources.csv_files import parse_header, write_records
from siftwood.sources.csv_records import (
    get_accepted_records,
    validate_records,
    profile_fields,
    build_schema,
    cast_records,
    get_rejected_records,
)
from siftwood.sources.tables import read_table
from siftwood.sources.workspace import new_scratch_path

LINE_ID = "line_id"

# Each typed table needs its schema in driver memory, so cap the uploads collected. Validation has no such limit.
MAX_UPLOADS = 100_000


@dataclass(frozen=True)
class Upload:
    """Metadata for an uploaded file. ``target_col`` is the user-selected prediction target, if any."""

    upload_id: int
    file_name: str
    header: str
    target_col: str | None

    @property
    def columns(self) -> list[str]:
        return parse_header(self.header)

    def target(self, dropped_cols: Sequence[str]) -> str | None:
        """Select the target column, excluding ``dropped_cols`` from the candidates."""
        return choose_target(
            [name for name in self.columns if name not in dropped_cols], self.target_col
        )


@dataclass(frozen=True)
class Uploads:
    """A set of uploaded files and their records. ``catalogue`` remains a DataFrame if it is too large to collect."""

    catalogue: list[Upload] | DataFrame
    lines: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, file_name: str | None = None
    ) -> Uploads:
        """Read all uploads from ``data_dir``, or only the one matching ``file_name``."""
        catalogue_df = read_table(spark, data_dir, "uploads").select(
            "upload_id", "file_name", "header", "target_col"
        )
        lines_df = read_table(spark, data_dir, "upload_lines")
        if file_name is not None:
            catalogue_df = catalogue_df.filter(col("file_name") == file_name)
        uploads = [Upload(*row) for row in sorted(catalogue_df.take(MAX_UPLOADS + 1))]
        if file_name is None:
            return cls(
                uploads if len(uploads) <= MAX_UPLOADS else catalogue_df, lines_df
            )
        if not uploads:
            raise ValueError(f"There is no upload named {file_name!r}")
        return cls(uploads, lines_df.filter(col("upload_id") == uploads[0].upload_id))

    @property
    def files(self) -> list[Upload]:
        if isinstance(self.catalogue, DataFrame):
            raise ValueError(
                f"There are over {MAX_UPLOADS:,} uploads; read them one by one, by name"
            )
        return self.catalogue

    def headers(self) -> DataFrame:
        """Return one row per ``upload_id`` with its column names in ``names``."""
        if isinstance(self.catalogue, list):
            header_rows = [
                (upload.upload_id, upload.columns) for upload in self.catalogue
            ]
            return create_local_df(
                self.lines.sparkSession,
                header_rows,
                "upload_id bigint, names array<string>",
            )

        @arrow_udf("array<string>")
        def parse_headers(headers: pa.Array) -> pa.Array:
            return pa.array([parse_header(header) for header in headers.to_pylist()])

        return self.catalogue.select(
            "upload_id", parse_headers("header").alias("names")
        )

    def checked(self) -> DataFrame:
        """Validate all records, adding the ``expected_fields``, ``fields`` and ``problem`` columns."""
        field_counts_df = self.headers().select(
            "upload_id", size("names").alias("expected_fields")
        )
        field_counts_df = (
            broadcast(field_counts_df)
            if isinstance(self.catalogue, list)
            else field_counts_df
        )
        return validate_records(
            spread(self.lines).join(field_counts_df, "upload_id"),
            col("expected_fields"),
        )

    def describe_columns(self) -> DataFrame:
        """Profile each upload's columns: name, ``data_type``, ``n_rows``, ``n_missing`` and ``is_date``."""
        columns_df = self.headers().select(
            "upload_id", posexplode("names").alias("position", "column_name")
        )
        profile_df = profile_fields(get_accepted_records(self.checked()), ["upload_id"])
        n_rows_expr = "coalesce(max(n_records) over (partition by upload_id), 0)"
        return columns_df.join(
            profile_df, ["upload_id", "position"], "left"
        ).selectExpr(
            *columns_df.columns,
            "coalesce(data_type, 'double') as data_type",
            f"{n_rows_expr} as n_rows",
            f"{n_rows_expr} - coalesce(n_present, 0) as n_missing",
            "coalesce(is_date, false) as is_date",
        )

    def tables(
        self, passthrough_cols: Sequence[str] = (), quarantine: str | None = None
    ) -> list[DataFrame]:
        """Return one typed DataFrame per upload, with ``passthrough_cols`` from its lines as the leading columns.

        Lines are parsed once for all uploads and written partitioned by ``upload_id``, so each DataFrame
        scans only its own partition. Invalid records are written to the ``quarantine`` path, if given.
        """
        spark, validated_df = self.lines.sparkSession, self.checked()
        path = new_scratch_path(spark)
        line_if_invalid = expr("if(problem is null, null, line)")
        validated_df.withColumn("line", line_if_invalid).write.partitionBy(
            "upload_id"
        ).parquet(path)
        validated_df = spark.read.schema(validated_df.schema).parquet(path)
        if quarantine:
            get_rejected_records(validated_df).write.parquet(quarantine)

        types_by_upload = {upload.upload_id: {} for upload in self.files}
        profile_df = profile_fields(
            get_accepted_records(validated_df), ["upload_id"]
        ).select("upload_id", "position", "data_type")
        for upload_id, position, data_type in profile_df.collect():
            types_by_upload[upload_id][position] = data_type
        return [
            cast_records(
                get_accepted_records(validated_df).filter(
                    col("upload_id") == upload.upload_id
                ),
                build_schema(upload.columns, types_by_upload[upload.upload_id]),
                passthrough_cols,
                inferred=True,
            )
            for upload in self.files
        ]


def export_upload(upload: Upload, lines: DataFrame, path: str) -> None:
    """Write all of an upload's lines, including invalid ones, as CSV files with headers."""
    write_records(lines.sortWithinPartitions(LINE_ID), upload.header, path)
