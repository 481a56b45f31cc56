"""Reading and writing CSV. All the records here, the corrupted ones too, are made up for the tests."""

import csv
import datetime
import random
from decimal import Decimal

import pytest

from siftwood import read_csv, write_csv
from siftwood.functions.columns import display_name
from siftwood.sources.csv_files import parse_header
from siftwood.sources.csv_records import validate_records
from siftwood.sources.uploads import Upload, Uploads, export_upload
from tests.comparing import assert_same_rows, collect_tuples


@pytest.fixture
def csv_file(tmp_path):
    def write(text, name="input.csv"):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_bytes(text.encode())
        return str(tmp_path / "in")

    return write


@pytest.mark.parametrize(
    ("header", "names"),
    [
        (
            ',a,"b, c",a,A,a,',
            ["Unnamed: 0", "a", "b, c", "a.1", "A", "a.2", "Unnamed: 6"],
        ),
        ("a,a,a.1", ["a", "a.2", "a.1"]),
        ('"say ""hi""", padded ', ['say "hi"', " padded "]),
    ],
)
def test_header_names(header, names):
    assert parse_header(header) == names


def test_reports_first_validation_error_per_record(frame):
    expected = {
        "": "blank",
        "   ": "blank",
        "\t": "short",
        "a,b": None,
        ",": None,
        '"a,\nb",c': None,
        'a "quoted" word,\\': None,
        '"' + 'say ""hi"" ' * 50_000 + '",b': None,
        "a,b,": "overlong",
        '"a"b,c,d': "misquoted",
        'a,"never closed': "misquoted",
        '"a"",b': "misquoted",
    }
    validated_df = validate_records(
        frame([(line,) for line in expected], "line string"), 2
    )
    assert dict(validated_df.select("line", "problem").collect()) == expected


def test_schema_inference_uses_all_values(spark, csv_file):
    columns = {
        "whole": (
            [" +5 ", "NA", '"-9223372036854775808"'],
            "bigint",
            [5, None, -(2**63)],
        ),
        "real": ([" +1. ", ".5E0", "99999999999999999999"], "double", [1.0, 0.5, 1e20]),
        "code": (
            ["1", "2", "9223372036854775808"],
            "string",
            ["1", "2", "9223372036854775808"],
        ),
        "huge": (["1", "2", "1e999"], "string", ["1", "2", "1e999"]),
        "suffix": (["1", "2", "3d"], "string", ["1", "2", "3d"]),
        "flag": (["TRUE", "false", '"None"'], "boolean", [True, False, None]),
        "mixed": (["true", "1", "none"], "string", ["true", "1", "none"]),
        "empty": (["", "#N/A", '""'], "double", [None, None, None]),
    }
    raw_values, expected_types, expected_values = zip(*columns.values())
    df = read_csv(
        spark,
        csv_file(
            "\n".join(",".join(record) for record in [columns, *zip(*raw_values)])
        ),
    )
    assert df.dtypes == list(zip(columns, expected_types))
    assert_same_rows(collect_tuples(df), list(zip(*expected_values)))


def test_malformed_records_are_quarantined_unchanged(spark, csv_file, tmp_path):
    path = csv_file(
        '﻿id,text\r\n1,"two\r\nlines"\r\n\r\n2\r\n3,a,b\r\n4,"x"y\r\nid,text\r\n5,"open'
    )
    df = read_csv(spark, path, quarantine=f"{tmp_path}/bad")
    assert df.columns == ["id", "text"]
    assert_same_rows(
        collect_tuples(df), [("1", "two\r\nlines"), ("2", None), ("id", "text")]
    )
    quarantined = dict(
        spark.read.parquet(f"{tmp_path}/bad").select("line", "problem").collect()
    )
    assert quarantined == {
        "3,a,b": "overlong",
        '4,"x"y': "misquoted",
        '5,"open': "misquoted",
    }


def test_rejects_files_with_mismatched_headers(spark, csv_file):
    csv_file("a,b\n1,2\n", "one.csv")
    with pytest.raises(ValueError, match="share one header"):
        read_csv(spark, csv_file("b,a\n1,2\n", "two.csv"))


@pytest.mark.parametrize(("split_bytes", "batch_rows"), [(150, 10_000), (2000, 3)])
def test_reassembles_records_across_splits_and_batches(
    spark, configure, tmp_path, split_bytes, batch_rows
):
    configure("spark.sql.files.maxPartitionBytes", str(split_bytes))
    configure("spark.sql.files.openCostInBytes", "1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    rng = random.Random(split_bytes)
    records = [
        (
            i,
            *(
                "x" + "".join(rng.choices('ab,"\n\r é', k=rng.choice([0, 3, 12])))
                for _ in range(2)
            ),
        )
        for i in range(200)
    ]
    records[77] = (77, "plain line\n" * 60, "\n\n")
    for name, file_records in ("one.csv", records[:150]), ("two.csv", records[150:]):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [("number", "first\nline", "second"), *file_records]
            )
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["number", "first\nline", "second"]
    assert sorted(collect_tuples(df)) == records


def test_export_round_trip_is_lossless(spark, frame, tmp_path):
    texts = [
        " padded\t",
        'q"uo,te',
        "back\\slash\\",
        "cr\r",
        "\nlf",
        "a\r\nb",
        "NA",
        "null",
        "#hash",
        "é",
        '""',
    ]
    timestamp = datetime.datetime(2024, 3, 10, 2, 30, 0, 123456)
    complete_rows = [
        (text, 0.1 + 0.2, Decimal("-1.50"), timestamp, True, 2**62, text)
        for text in texts
    ]
    schema = "a string, b double, c decimal(10,2), d timestamp_ntz, e boolean, f bigint, g string"
    df = frame([*complete_rows, ("", float("nan"), *[None] * 5)], schema)
    write_csv(df, f"{tmp_path}/out")
    reloaded_df = read_csv(spark, f"{tmp_path}/out", schema, missing=[""])
    assert_same_rows(
        collect_tuples(reloaded_df), [*complete_rows, (None,) * 7], tolerance=0
    )


@pytest.mark.parametrize("body", ["", '1,2,3,"x, y"\n'])
def test_round_trip_preserves_column_names_differing_only_by_case(
    spark, csv_file, tmp_path, body
):
    df = read_csv(spark, csv_file(f'Score,score,a.${{b}},"c, `d`"\n{body}'))
    write_csv(df, f"{tmp_path}/out")
    reloaded_df = read_csv(spark, f"{tmp_path}/out")
    assert [display_name(name) for name in reloaded_df.columns] == [
        "Score",
        "score",
        "a.${b}",
        "c, `d`",
    ]
    assert collect_tuples(reloaded_df) == ([(1, 2, 3, "x, y")] if body else [])


def test_unclosed_quote_does_not_affect_later_records(spark, frame, tmp_path):
    records = ["1,a", '2,"open', '3,"c"', "4,d\r"]
    lines_df = frame(
        zip(range(4), [7] * 4, records), "line_id long, upload_id long, line string"
    )
    upload = Upload(7, "made-up.csv", "id,text", None)
    export_upload(upload, lines_df.coalesce(1), f"{tmp_path}/out")
    (upload_df,) = Uploads([upload], lines_df).tables()
    assert sorted(collect_tuples(read_csv(spark, f"{tmp_path}/out"))) == [
        (1, "a"),
        (3, "c"),
        (4, "d\r"),
    ]
    assert sorted(collect_tuples(upload_df)) == [(1, "a"), (3, "c"), (4, "d\r")]
    assert b'2,"open' in next((tmp_path / "out").glob("part-*")).read_bytes()


@pytest.mark.parametrize(
    "last", ["x", '"quoted, soundly"'], ids=["never closed", "closed by another field"]
)
def test_unclosed_quote_quarantines_only_one_record_across_splits(
    spark, configure, csv_file, tmp_path, last
):
    configure("spark.sql.files.maxPartitionBytes", "100000")
    records = [f"{i},x" for i in range(99_999)] + [f"99999,{last}"]
    records[10] = '10,"open'
    df = read_csv(
        spark, csv_file("\n".join(["id,text", *records])), quarantine=f"{tmp_path}/bad"
    )
    assert df.count() == df.filter("id != 10").distinct().count() == 99_999
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/bad").select("line", "problem")
    ) == [('10,"open', "misquoted")]


@pytest.mark.parametrize("split_bytes", [70, 10**6])
def test_handles_unclosed_quotes_mixed_with_multiline_records(
    spark, configure, csv_file, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", str(split_bytes))
    configure("spark.sql.files.openCostInBytes", "1")
    parsed_values = {
        "plain": "plain",
        '"open': None,
        '"a\r\nb""\n\nc"': 'a\r\nb"\n\nc',
        '"x, y"': "x, y",
    }
    fields = random.Random(1).choices(list(parsed_values), [6, 1, 2, 1], k=150)
    text = "".join(f"{i},{field}\r\n" for i, field in enumerate(fields))
    expected = [
        (i, parsed_values[field])
        for i, field in enumerate(fields)
        if parsed_values[field]
    ]
    assert (
        sorted(collect_tuples(read_csv(spark, csv_file(f"id,text\r\n{text}"))))
        == expected
    )


def test_files_with_only_single_line_records_are_parsed_in_jvm(
    spark, configure, csv_file, capsys
):
    configure("spark.sql.files.maxPartitionBytes", "200")
    csv_file("id,text\n" + '1,"a, b"\n' * 50, "one.csv")
    df = read_csv(
        spark, csv_file("id,text\n2,c\n", "two.csv"), "id string, text string"
    )
    df.explain()
    assert "Arrow" not in capsys.readouterr().out
    assert sorted(collect_tuples(df)) == [("1", "a, b")] * 50 + [("2", "c")]
    repeated_header_df = read_csv(spark, csv_file("id,text\nid,text\n", "three.csv"))
    assert sorted(collect_tuples(repeated_header_df))[-3:] == [
        ("1", "a, b"),
        ("2", "c"),
        ("id", "text"),
    ]
