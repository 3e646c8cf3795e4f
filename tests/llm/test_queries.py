"""Tests for the corpus queries on a full data directory, checked against brute force."""

import hashlib
import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from firmlake.llm import queries
from firmlake.llm.html_text import main_text
from firmlake.llm.license_texts import TEMPLATES
from tests.llm import brute_force


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    rows = pq.read_table(folder / "documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture
def result(spark, folder):
    return lambda query: {
        row[0]: row[1:] for row in query(spark, str(folder)).collect()
    }


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_personal_data(result, texts):
    for doc_id, (*counts, digest, actual_labels) in result(
        queries.personal_data
    ).items():
        spans = brute_force.find_base_pii_spans(texts[doc_id])
        kinds, labels = [span[0] for span in spans], [
            ":".join(map(str, span)) for span in spans
        ]
        assert counts == [
            kinds.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(labels).encode())
        assert set(labels) <= set(actual_labels.split(","))


def test_near_duplicates(result, texts):
    assert result(queries.near_copies) == brute_force.find_near_duplicate_groups(texts)


def test_exact_repeats(result, texts):
    expected = {
        i: (
            len(texts[i].encode()),
            sum(b - a for a, b in spans),
            len(spans),
            sha256(deduplicated),
        )
        for i, (spans, deduplicated) in brute_force.exact_repeats(
            texts, 200, False
        ).items()
    }
    assert result(queries.exact_repeats) == expected


def get_ngrams(text: str, n: int, token_pattern: str = r"\S+") -> set[tuple[str, ...]]:
    words = re.findall(token_pattern, text.lower())
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def test_fuzzy_repeats(result, texts):
    removed_counts = {
        doc_id: row[1] for doc_id, row in result(queries.fuzzy_repeats).items()
    }
    seen, duplicate_ids = set(), []
    for doc_id in sorted(texts):
        passages = get_ngrams(texts[doc_id], 50)
        if passages & seen:
            duplicate_ids.append(doc_id)
        seen |= passages
    assert duplicate_ids and all(
        removed_counts[doc_id] >= 50 for doc_id in duplicate_ids
    )


def test_benchmark_leaks(result, folder, texts):
    items = pq.read_table(folder / "benchmark.parquet")["text"].to_pylist()

    def find_overlapping_docs(n: int) -> set[int]:
        benchmark_ngrams = set().union(
            *(get_ngrams(item, n, r"[^\W_]+") for item in items)
        )
        return {
            i
            for i, text in texts.items()
            if benchmark_ngrams & get_ngrams(text, n, r"[^\W_]+")
        }

    flagged_ids = {
        doc_id for doc_id, row in result(queries.benchmark_leaks).items() if row[0]
    }
    assert set() < find_overlapping_docs(13) <= flagged_ids <= find_overlapping_docs(6)


def test_declared_licenses(result, texts):
    actual = {
        doc_id: row[0] for doc_id, row in result(queries.declared_licenses).items()
    }
    assert actual == {i: brute_force.detect_license(texts[i], TEMPLATES) for i in texts}
    licensed_ids = {doc_id for doc_id, name in actual.items() if name}
    assert licensed_ids == {
        i for i in texts if re.search("(?i)license|rights reserved", texts[i])
    }


def test_packed_sequences(spark, folder, texts):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    ids = {i: np.array([*tokenizer.encode(texts[i]).ids, 2], "<u4") for i in texts}

    segments = queries.packed_sequences(spark, str(folder)).collect()

    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            ids[segment.doc_id][segment.start :][: segment.length]
        )
    total_tokens = sum(map(len, ids.values()))
    assert sum(segment.length for segment in segments) == total_tokens
    assert len({segment.sequence_id for segment in segments}) == -(
        -total_tokens // 4096
    )


def test_page_texts(result, folder):
    expected = {}
    for page in pq.read_table(folder / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert result(queries.page_texts) == expected


def test_extracts_main_text_without_semantic_tags(folder):
    pages = pq.read_table(folder / "pages.parquet")["html"].to_pylist()
    landmark_re = re.compile(
        r"<(/?)(?:article|main|nav|header|footer|aside|div)\b[^>]*>"
    )

    n_matches = sum(
        main_text(landmark_re.sub(r"<\1div>", page)) == main_text(page)
        for page in pages
    )

    assert n_matches >= 0.9 * len(pages)


@pytest.mark.parametrize(
    "name",
    [
        "personal_data",
        "maximal_chats",
        "benchmark_leaks",
        "declared_licenses",
        "hilbert_shards",
    ],
)
def test_query_plans_have_no_python_udfs_or_cross_joins(
    spark, folder, monkeypatch, name
):
    stage_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        stage_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    stage_dfs.append(getattr(queries, name)(spark, str(folder)))
    for df in stage_dfs:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoop", plan)
