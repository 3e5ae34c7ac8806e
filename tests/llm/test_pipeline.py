import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Fake credential for testing.
SECRET = "password=MadeUp123"


@pytest.fixture
def write_documents(spark, tmp_path):
    def write(rows):
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA)).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        return spark.read.parquet(f"{tmp_path}/documents.parquet")

    return write


def test_each_stage_processes_previous_stage_output(spark, tmp_path, write_documents):
    rng = random.Random(0)
    clean_texts = [
        f"{generate_text(rng, 100)} {SECRET}",
        *(generate_text(rng, 100) for _ in range(58)),
        generate_text(rng, 30_000),
    ]
    dirty_texts = [
        *EDGE_CASE_TEXTS[:-1],
        "buy now " * 100,
        clean_texts[1],
        apply_random_edits(rng, clean_texts[2], 1),
    ]
    sources = ["a"] * 5 + [None] * 15 + ["b"] * 60
    rows = [
        (i, text, None, sources[i], len(text or ""))
        for i, text in enumerate(clean_texts + dirty_texts)
    ]
    docs_df = write_documents(
        [*rows, rows[3], (None, generate_text(rng, 100), None, "a", None)]
    )

    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1] if results else docs_df, str(tmp_path)).write.parquet(
            f"{tmp_path}/{name}"
        )
        results.append(spark.read.parquet(f"{tmp_path}/{name}"))
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])

    def count_doc_ids(df):
        return Counter(row.doc_id for row in df.select("doc_id").collect())

    filtered_df, deduplicated_df, masked_df, mixed_df, packed_df = results
    assert count_doc_ids(filtered_df) == Counter(
        [*range(60), 3, None, len(rows) - 2, len(rows) - 1]
    )
    assert (
        count_doc_ids(deduplicated_df)
        == count_doc_ids(masked_df)
        == Counter([*range(60), None])
    )
    (redacted_row,) = set(masked_df.collect()) - set(deduplicated_df.collect())
    assert redacted_row.text.endswith(
        " password=[REDACTED]"
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert count_doc_ids(mixed_df.filter("source = 'a'")) == Counter(
        [*range(5), None] * 3
    )
    assert set(mixed_df.collect()) <= set(masked_df.collect())
    assert count_doc_ids(packed_df.filter("piece = 0")) == count_doc_ids(mixed_df)
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), packed_df)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_unfiltered_rows(
    spark, tmp_path, write_documents, name, stage
):
    docs_df = write_documents(
        [
            (None,) * 5,
            *((i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
        ]
    )
    output_ids = {row.doc_id for row in stage(spark, docs_df, str(tmp_path)).collect()}
    dropped_blank_ids = {None, 0, 1, 2} if name == "source_mixing" else set()
    assert output_ids == {None, *range(len(EDGE_CASE_TEXTS))} - dropped_blank_ids


def test_handles_empty_input(spark, tmp_path, write_documents):
    write_documents([])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
