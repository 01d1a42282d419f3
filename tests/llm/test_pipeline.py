"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

from random import Random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    replace_random_words,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from troyline.llm.frames import read_table, materialize


def write_inputs(spark, sf_dir, rows, items):
    docs = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "n_chars", F.lit(None).cast("bigint")
    )
    docs.withColumns({"removed": F.lit(1), "kept": F.lit(False)}).write.parquet(
        f"{sf_dir}/documents.parquet"
    )
    create_df(spark, "item_id bigint, text string", items).write.parquet(
        f"{sf_dir}/benchmark.parquet"
    )


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = Random(16)
    article = random_sentence(rng, 200)
    question = random_sentence(rng, 30)
    block = "\n".join(random_sentence(rng, 8) for _ in range(30))
    rows = [
        (1, f"Home | Shop | Help\n{article}"),
        (2, "buy " * 100),
        (3, block),
        (4, block),
        (5, f"{random_sentence(rng, 300)}\n{block}"),
        (6, replace_random_words(rng, article, 2)),
        (7, f"{random_sentence(rng, 100)} {question}"),
        (8, random_sentence(rng, 2000)),
        (9, None),
        (10, ""),
        (None, random_sentence(rng, 20)),
    ]
    write_inputs(spark, tmp_path, [*rows, rows[7]], [(0, question)])
    docs, doc_ids_by_stage = read_table(spark, str(tmp_path), "documents"), []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes
        assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [None, 1, 3, 4, 5, 6, 7, 8, 8],
        [None, 1, 3, 5, 6, 7, 8, 8],
        [None, 1, 3, 5, 7, 8],
        [None, 1, 3, 5, 8],
    ]
    assert_conflicting_columns_preserved(docs.toArrow())

    texts = dict(collect_sorted_rows(docs, "doc_id", "text"))
    assert (texts[1], texts[3], texts[8]) == (article, block, rows[7][1])
    assert texts[5].count("\n") < 8
    pieces = collect_sorted_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)), "doc_id", "piece"
    )
    assert pieces[:6] == [(None, 0), (1, 0), (3, 0), (5, 0), (8, 0), (8, 1)]


def test_empty_input_produces_empty_output(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
