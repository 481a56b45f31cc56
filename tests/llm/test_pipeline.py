"""Each stage's decisions take effect, and retried tasks change nothing. All texts here are made up for the tests."""

import pytest
from pyspark import TaskContext
from siftwood.llm.exact_dedup import find_exact_copies
from siftwood.llm.packing import pack_documents
from siftwood.llm.substring_dedup import remove_repeated_windows
from siftwood.llm.warc import read_warc, write_warc
from tests.comparing import collect_tuples
from tests.llm.corpora import build_edge_case_corpus, generate_text
from tests.llm.test_packing import get_tokenizer_path

BENCHMARK_QUESTION = generate_text(700, 25)
INJECTED_DOCUMENTS = {
    1000: f"{generate_text(1000, 60)} zonkhead",
    1001: generate_text(1001, 60),
    1002: f"{generate_text(1001, 60)}\n",
    1003: f"{generate_text(1001, 60)} and more",
    1004: f"{generate_text(1004, 60)} {BENCHMARK_QUESTION}",
    1005: None,
    1006: generate_text(1006, 30_000),
}


@pytest.fixture
def tables(table, frame, tmp_path):
    labelled_rows = [
        (doc_id, generate_text(doc_id, 40) + " zonkhead" * (doc_id % 4 == 0))
        for doc_id in range(80)
    ]
    table(
        [*labelled_rows, *INJECTED_DOCUMENTS.items(), labelled_rows[1], (None, "no id")]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(80)]
    frame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    frame(
        [(1, BENCHMARK_QUESTION), (2, None)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def inject_task_failures(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize(
    "operator",
    [
        find_exact_copies,
        remove_repeated_windows,
        lambda df: pack_documents(df, get_tokenizer_path(), 1),
    ],
    ids=["copies", "windows", "packing"],
)
def test_task_retries_do_not_change_results(table, operator):
    df = table(build_edge_case_corpus())
    assert sorted(collect_tuples(operator(inject_task_failures(df)))) == sorted(
        collect_tuples(operator(df))
    )


def test_write_warc_writes_each_page_exactly_once_on_retry(spark, table, tmp_path):
    pages_df = table(
        [(page_id, "u", generate_text(page_id, 9)) for page_id in range(30)],
        "page_id long, url string, html string",
    )
    write_warc(inject_task_failures(pages_df), f"{tmp_path}/out", file_bytes=1)
    assert sorted(
        row.page_id for row in read_warc(spark, f"{tmp_path}/out").collect()
    ) == list(range(30))
