"""Tests for Hilbert curve sharding: curve properties, balanced shards and data skipping."""

import random
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest

from firmlake.llm.queries import hilbert_shards
from firmlake.llm.sharding import (
    document_size,
    plan_shards,
    with_hilbert_index,
    write_shards,
)
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    documents,
    make_df,
    make_edge_case_documents,
    with_conflicting_columns,
)


def compute_hilbert_indices(spark, cells: list[tuple], bits: int) -> dict[tuple, int]:
    axes = [f"x{i}" for i in range(len(cells[0]))]
    schema = ", ".join(f"{name} int" for name in ["n", *axes])
    df = make_df(spark, [(n, *cell) for n, cell in enumerate(cells)], schema)
    return {
        cells[row.n]: row.curve for row in with_hilbert_index(df, axes, bits).collect()
    }


def assert_sharded_in_order(rows: list, num_shards: int) -> None:
    total_size = sum(row.size for row in rows)
    offset = 0
    next_slot = Counter()
    for row in sorted(rows, key=lambda row: (row.curve, row.text_crc32, row.doc_id)):
        shard = (2 * offset + row.size) * num_shards // (2 * total_size)
        assert (row.shard, row.slot) == (shard, next_slot[shard])
        offset, next_slot[shard] = offset + row.size, next_slot[shard] + 1


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 3), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_cells_once_and_blocks_contiguously(
    spark, dimensions, bits
):
    cells = list(product(range(1 << bits), repeat=dimensions))
    indices = compute_hilbert_indices(spark, cells, bits)
    assert sorted(indices.values()) == list(range(len(cells)))
    path = sorted(cells, key=indices.get)
    assert all(sum(abs(a - b) for a, b in zip(*step)) == 1 for step in pairwise(path))
    for level in range(bits):
        blocks = [tuple(x >> level for x in cell) for cell in path]
        assert sum(a != b for a, b in pairwise(blocks)) == len(set(blocks)) - 1


def test_hilbert_shards_match_sequential_reference(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    points = {
        d["doc_id"]: (d["lang"], d["source"], len(texts[d["doc_id"]]) + 8) for d in docs
    }
    axes = list(map(sorted, zip(*points.values())))

    def get_rank_bucket(value, axis: list) -> int:
        return (
            (bisect_left(axis, value) + bisect_right(axis, value))
            * 256
            // (2 * len(axis))
        )

    cells = {
        doc_id: tuple(map(get_rank_bucket, point, axes))
        for doc_id, point in points.items()
    }
    indices = compute_hilbert_indices(spark, sorted(set(cells.values())), 8)

    rows = hilbert_shards(spark, str(data_root / "sf0.01")).collect()

    actual = [
        (r.doc_id, r.size, r.text_crc32, r.curve, r.law, r.grown_shard) for r in rows
    ]
    assert sorted(actual) == [
        (doc_id, len(text) + 8, zlib.crc32(text), indices[cells[doc_id]], "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert_sharded_in_order(rows, 24)
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(24)]
    assert all(
        abs(size - sum(sizes) / 24) <= max(row.size for row in rows) for size in sizes
    )


def test_shards_are_balanced_with_edge_case_rows_and_skewed_cell(spark):
    texts = {
        1: "é" * 400_000,
        2: None,
        3: "",
        **dict.fromkeys(range(10, 610), "copy " * 800),
    }
    plan = plan_shards(
        make_edge_case_documents(spark, texts),
        ["lang", "size", document_size()],
        4,
        bits=3,
    )
    rows = sorted(plan.collect())
    assert [row[:2] for row in rows[:3]] == [(1, 800_008), (2, 8), (3, 8)]
    assert rows[1].text_crc32 == 0
    assert_sharded_in_order(rows, 4)
    assert sorted(Counter(row.shard for row in rows[3:]).values()) == [200, 200, 200]


def test_empty_input_returns_empty_plan(spark):
    assert plan_shards(documents(spark, {}), ["lang"], 3, bits=2).isEmpty()


def test_written_shards_allow_data_skipping_on_either_dimension(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, "text", *(f"{rng.randrange(64):02}" for _ in "xy")) for n in range(4000)
    ]
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    write_shards(
        docs, plan_shards(docs, ["lang", "source"], 16, bits=6), str(tmp_path / "out")
    )

    shards = [pq.read_table(tmp_path / f"out/shard={n}").to_pydict() for n in range(16)]
    assert sorted(doc_id for shard in shards for doc_id in shard["doc_id"]) == list(
        range(4000)
    )
    assert all(shard["slot"] == list(range(250)) for shard in shards)
    for col in ("lang", "source"):
        scan_counts = [
            sum(min(s[col]) <= f"{v:02}" <= max(s[col]) for s in shards)
            for v in range(64)
        ]
        assert sum(scan_counts) / 64 < 7
