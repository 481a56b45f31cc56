"""Backfill an incremental job from an existing table, one range at a time."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from siftwood.operators.frames import run_concurrently
from siftwood.sources.files import Location
from siftwood.streaming.schedule import Schedule

NUM_RANGES = 3


def split_into_ranges(
    df: DataFrame, order_by: str, num_ranges: int = NUM_RANGES
) -> list[DataFrame]:
    """Split ``df`` into consecutive equal-width ranges of a non-null integer, date or timestamp column."""
    order_col = col(order_by)
    min_val, max_val = df.agg(F.min(order_col), F.max(order_col)).first()
    splits = (
        []
        if min_val is None
        else [
            min_val + (max_val - min_val) * i // num_ranges
            for i in range(1, num_ranges)
        ]
    )
    bounds = [lit(str(split)).cast(df.schema[order_by].dataType) for split in splits]
    lower_filters = [lit(True), *[order_col > bound for bound in bounds]]
    upper_filters = [*[order_col <= bound for bound in bounds], lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def backfill(
    df: DataFrame,
    order_by: str,
    base_dir: str,
    start_query: Callable[[DataFrame, Schedule], StreamingQuery],
) -> None:
    """Replay ``df`` through a streaming job by writing it as Parquet files to ``<base_dir>/landing``."""
    spark = df.sparkSession

    def start_stream(path: str, schedule: Schedule) -> StreamingQuery:
        return start_query(
            spark.readStream.schema(df.schema).parquet(path, recursiveFileLookup=True),
            schedule,
        )

    run_backfill(
        spark,
        [range_df.write.parquet for range_df in split_into_ranges(df, order_by)],
        base_dir,
        start_stream,
    )


def run_backfill(
    spark: SparkSession,
    writers: Sequence[Callable[[str], object]],
    base_dir: str,
    start_query: Callable[[str, Schedule], StreamingQuery],
) -> None:
    """Publish each writer's batch to the landing directory, restarting the query from its checkpoint after each.

    Batches already in the landing directory are skipped, so an interrupted backfill is safe to rerun.
    """
    landing_dir = Location(spark, f"{base_dir}/landing")
    schedule = Schedule(f"{base_dir}/checkpoint")
    staging_dir = Location(spark, f"{base_dir}/staging/{uuid.uuid4().hex}")
    writers_by_name = {
        f"{index:05d}": write_fn for index, write_fn in enumerate(writers)
    }
    pending = {
        name: write_fn
        for name, write_fn in writers_by_name.items()
        if not (landing_dir / name).exists()
    }
    if landing_dir.exists():
        start_query(landing_dir.path, schedule).awaitTermination()
    run_concurrently(
        spark,
        [
            partial(write_fn, (staging_dir / name).path)
            for name, write_fn in pending.items()
        ],
    )
    for name in pending:
        (staging_dir / name).move_to(landing_dir / name)
        start_query(landing_dir.path, schedule).awaitTermination()
