"""Per-stage and end-to-end tests for the corpus pipeline."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from firmlake.llm.queries import resolve_tokenizer_path
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    make_df,
    make_edge_case_documents,
)

_TEXT_GENERATOR = TextGenerator(23)
BENCHMARK_ITEM = _TEXT_GENERATOR.prose(30)
CLEAN = {doc_id: _TEXT_GENERATOR.prose(200) for doc_id in range(20)} | {
    20: _TEXT_GENERATOR.prose(20_000)
}
# The email address is synthetic.
PRIVATE = {30: _TEXT_GENERATOR.prose(100) + " someone@example.org"}
LOW_QUALITY = {
    40: None,
    41: "",
    42: "spam " * 200,
    43: "### ".join(_TEXT_GENERATOR.words(200)),
}
DUPLICATES = {50: CLEAN[1], 51: CLEAN[2] + " and a little more"}
CONTAMINATED = {60: f"{_TEXT_GENERATOR.prose(100)} {BENCHMARK_ITEM}"}
TEXTS = CLEAN | PRIVATE | LOW_QUALITY | DUPLICATES | CONTAMINATED


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark_df = make_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", LOW_QUALITY),
        ("near_duplicates", DUPLICATES),
        ("decontamination", CONTAMINATED),
        ("pii", {}),
    ],
)
def test_each_stage_drops_only_expected_documents(spark, data_dir, name, dropped):
    docs = make_edge_case_documents(spark, TEXTS)

    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)

    assert result_df.dtypes == docs.dtypes
    assert {row.doc_id for row in result_df.collect()} - {
        None
    } == TEXTS.keys() - dropped.keys()


def test_redaction_updates_length_column(spark):
    docs = make_df(
        spark,
        [(1, "to anyone@example.org", 21)],
        "doc_id long, text string, n_chars int",
    )

    assert dict(corpus_pipeline.STAGES)["pii"](spark, docs, "").collect() == [
        (1, "to [EMAIL]", 10)
    ]


def test_packed_token_ids_reflect_filtering_and_redaction(spark, data_dir):
    make_edge_case_documents(spark, TEXTS).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    ids = {}
    for segment in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        ids.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )

    expected = CLEAN | {30: PRIVATE[30].replace("someone@example.org", "[EMAIL]")}
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    assert ids == {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text in expected.items()
    }


def test_empty_input(spark, data_dir):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
