"""Incremental jobs lose nothing and double nothing when batches are late, repeated or interrupted."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from siftwood.jobs import feeds, feeds_sql
from siftwood.sources.keyed_table import KeyedTable
from siftwood.streaming.backfill import backfill, split_into_ranges
from siftwood.streaming.ingest import ingest_csv
from siftwood.streaming.monitors import (
    summary_table,
    monitor_metrics,
    monitor_statistics,
)
from siftwood.streaming.schedule import Schedule
from tests.comparing import assert_same_rows, collect_tuples

RECORD_SCHEMA = "id int, version int, text string, label string"


@pytest.mark.parametrize("batches_per_snapshot", [32, 2])
def test_the_latest_version_wins_in_any_order(
    spark, frame, tmp_path, batches_per_snapshot
):
    table = KeyedTable(
        spark, str(tmp_path), ["id"], ["version"], ["label"], batches_per_snapshot
    )
    newer = [(1, 5, None, None), (3, 1, "new", None), (3, 2, "newer", None)]
    for batch in (
        [(1, None, "start", "kept"), (2, None, "alone", None)],
        newer,
        [(1, 4, "late", None)],
        newer,
    ):
        table.upsert(frame(batch, RECORD_SCHEMA))
    assert sorted(collect_tuples(table.read())) == [
        (1, 5, None, "kept"),
        (2, None, "alone", None),
        (3, 2, "newer", None),
    ]


def test_an_unfinished_write_is_ignored(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
    table.upsert(frame([(1, 1, "a", None)], RECORD_SCHEMA))
    # A folder as a crashed write would leave it, made up for the test.
    (tmp_path / "000000000001-changes").mkdir()
    (tmp_path / "000000000001-changes" / "part-0.parquet").write_text("cut off")
    table.upsert(frame([(2, 1, "b", None)], RECORD_SCHEMA))
    assert table.read().count() == 2


def test_stretches_cover_every_row_once(spark):
    rows = spark.range(-5, 95)
    assert [stretch.count() for stretch in split_into_ranges(rows, "id")] == [
        34,
        33,
        33,
    ]
    assert [
        stretch.count() for stretch in split_into_ranges(rows.filter("id = 3"), "id")
    ] == [1, 0, 0]
    assert [
        stretch.count() for stretch in split_into_ranges(rows.filter("id > 99"), "id")
    ] == [0]


def test_metrics_survive_a_crash_between_their_two_writes(
    spark, frame, tmp_path, monkeypatch
):
    messages = zip(
        ["day"] * 6,
        [0, 1, 4, 5, 8, 9],
        [1, 2, 3, 4, 1, 5],
        "aabbab",
        ["a", "b", "b", None, "a", "b"],
    )
    feed = frame(
        messages, "day string, arrival int, id int, actual string, predicted string"
    )
    table = summary_table(spark, f"{tmp_path}/metrics", ["day"])
    upsert = KeyedTable.upsert
    calls = []

    def crash_once(self, rows):
        calls.append(self.path)
        if len(calls) == 4:
            raise ConnectionError("made up for the test")
        upsert(self, rows)

    def run():
        backfill(
            feed,
            "arrival",
            str(tmp_path),
            lambda stream, schedule: monitor_metrics(stream, "id", table, schedule),
        )

    monkeypatch.setattr(KeyedTable, "upsert", crash_once)
    with pytest.raises(StreamingQueryException):
        run()
    run()
    assert_same_rows(
        collect_tuples(table.read()), [("day", 4, 0.75, 5 / 6, 0.75, 11 / 15)]
    )


def test_statistics_of_constant_and_empty_columns(spark, frame, tmp_path):
    readings = [
        (0, 1, 0.7, None),
        (1, None, 0.7, None),
        (2, 3, None, None),
        (3, None, 0.7, None),
    ]
    rows = frame(readings, "id int, x int, flat double, empty double")
    watched = ["x", "flat", "empty"]
    table = summary_table(spark, f"{tmp_path}/statistics", ["column_name"])
    backfill(
        rows,
        "id",
        str(tmp_path),
        lambda feed, schedule: monitor_statistics(feed, watched, table, schedule),
    )
    expected = [
        ("x", 4, 2, 2.0, 0.5**0.5),
        ("flat", 4, 3, 0.7, 1.0),
        ("empty", 4, 0, None, None),
    ]
    assert_same_rows(collect_tuples(table.read()), expected)


@pytest.mark.parametrize(
    "job", [feeds.stream_clean, feeds.stream_missing_summary, feeds.stream_score_upsert]
)
def test_a_feed_survives_a_crash_inside_a_batch(
    spark, duck, data_dir, tmp_path, monkeypatch, job
):
    ((middle,),) = duck.execute(
        "SELECT quantile_disc(message_id, 0.5) FROM boardings"
    ).fetchall()

    def crashing_backfill(rows, order_by, folder, start):
        crash = when(
            col("message_id").between(middle, middle + 20),
            raise_error("made up for the test"),
        )
        ids = crash.otherwise(col("message_id"))
        backfill(
            rows,
            order_by,
            folder,
            lambda feed, schedule: start(feed.withColumn("message_id", ids), schedule),
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(feeds, "backfill", crashing_backfill)
        job(spark, data_dir, str(tmp_path))
    expected = duck.execute(getattr(feeds_sql, job.__name__.upper())).fetchall()
    assert_same_rows(collect_tuples(job(spark, data_dir, str(tmp_path))), expected)


def test_an_unclosed_quote_in_a_stream_costs_one_record(
    spark, configure, tmp_path, scratch_tables
):
    configure("spark.sql.files.maxPartitionBytes", "100000")
    (tmp_path / "landing").mkdir()
    # The flawed record is made up for the test.
    records = [
        f"{number},x" if number != 10 else '10,"open' for number in range(100_000)
    ]
    (tmp_path / "landing" / "1.csv").write_text("\n".join(["id,text", *records]))
    schema = StructType.fromDDL("id bigint, text string")
    before = scratch_tables()
    landing, table, quarantine, checkpoint = (
        f"{tmp_path}/{name}" for name in ("landing", "table", "bad", "state")
    )
    ingest_csv(
        spark, landing, schema, table, quarantine, Schedule(checkpoint)
    ).awaitTermination()
    assert spark.read.parquet(table).count() == 99_999 and scratch_tables() == before
    assert [row.line for row in spark.read.parquet(quarantine).collect()] == [
        '10,"open'
    ]


def test_a_csv_batch_that_is_loaded_again_counts_once(spark, tmp_path):
    landing = tmp_path / "landing"
    table = f"{tmp_path}/table"
    quarantine = f"{tmp_path}/quarantine"
    landing.mkdir()

    def catch_up(checkpoint):
        schema = StructType.fromDDL("id bigint, text string")
        schedule = Schedule(f"{tmp_path}/{checkpoint}")
        ingest_csv(
            spark, str(landing), schema, table, quarantine, schedule
        ).awaitTermination()

    # The flawed records are made up for the test.
    (landing / "1.csv").write_text('id,text\n1,"a\nb"\n1.5,NA\n2,"x"y\n')
    catch_up("lost")
    catch_up("kept")
    (landing / "2.csv").write_text("id,text\n3\n4,a,b\n")
    catch_up("kept")
    assert_same_rows(
        collect_tuples(spark.read.parquet(table)),
        [(1, "a\nb", 0), (None, None, 0), (3, None, 1)],
    )
    assert sorted(row.line for row in spark.read.parquet(quarantine).collect()) == [
        '2,"x"y',
        "4,a,b",
    ]
