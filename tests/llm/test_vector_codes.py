"""Tests for vector compression against a brute-force product quantization reference."""

import hashlib
import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmlake.llm.hadamard import nearest_entries, walsh_hadamard
from firmlake.llm.queries import vector_codes
from firmlake.llm.vector_codes import compress_vectors, reconstruct_vectors
from tests.llm.made_up import make_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def nearest(part, codebook) -> tuple[int, int]:
    return min(
        (sum((x - y) ** 2 for x, y in zip(part, e)), i) for i, e in enumerate(codebook)
    )


def quantize_brute_force(
    rows: list[tuple], num_subspaces=8, codebook_size=16, iterations=6
) -> tuple[list, list]:
    rows = sorted(rows, key=lambda row: row[:2])
    width = -(-max(len(vector) for _, vector, _ in rows) // num_subspaces)
    padded = [
        [math.floor(Fraction(x) * 4096) for x in v] + [0] * num_subspaces * width
        for _, v, _ in rows
    ]
    subspaces = [
        [vector[p * width : (p + 1) * width] for vector in padded]
        for p in range(num_subspaces)
    ]
    codebooks = [subvectors[:codebook_size] for subvectors in subspaces]
    for _ in range(iterations):
        for codebook, subvectors in zip(codebooks, subspaces):
            assignments = [nearest(subvector, codebook)[1] for subvector in subvectors]
            for index in set(assignments):
                members = [
                    subvector
                    for subvector, i in zip(subvectors, assignments)
                    if i == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
    matches_by_row = [
        list(map(nearest, vector, codebooks)) for vector in zip(*subspaces)
    ]
    errors = [sum(error for error, _ in matches) for matches in matches_by_row]
    error_by_label = Counter()
    for (*_, label), error in zip(rows, errors):
        error_by_label[label] += error

    def null_on_overflow(error: int) -> int | None:
        return error if error < 2**63 else None

    codes = [
        (
            vec_id,
            label,
            bytes(index for _, index in matches),
            null_on_overflow(error),
            null_on_overflow(error_by_label[label]),
        )
        for (vec_id, _, label), matches, error in zip(rows, matches_by_row, errors)
    ]
    return codes, codebooks


def test_walsh_hadamard_basis_is_sequency_ordered_and_orthogonal():
    basis = walsh_hadamard(np.eye(16, dtype=np.int64)).T
    assert np.count_nonzero(np.diff(basis), axis=1).tolist() == list(range(16))
    assert np.array_equal(basis @ basis.T, 16 * np.eye(16))


@pytest.mark.parametrize("reach", [2, 5000, 2**62])
@pytest.mark.parametrize("width", [1, 3, 8, 13])
def test_pruned_search_finds_nearest_entry(width, reach):
    rng = np.random.default_rng(width)
    vectors, codebook = (rng.integers(-reach, reach, (n, width)) for n in (200, 16))
    indices, distances = nearest_entries(vectors, codebook)
    expected = [nearest(vector, codebook.tolist()) for vector in vectors.tolist()]
    assert list(zip(distances.tolist(), indices.tolist())) == expected


def test_vector_codes_match_brute_force_reference(spark, data_root):
    data = pq.read_table(data_root / "sf0.01/embeddings.parquet").to_pydict()
    codes, codebooks = quantize_brute_force(
        list(zip(data["vec_id"], data["embedding"], data["label"]))
    )
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    expected = [
        (vec_id, code.hex(), *errors, digest) for vec_id, _, code, *errors in codes
    ]
    assert sorted(vector_codes(spark, str(data_root / "sf0.01")).collect()) == expected


def test_compression_handles_edge_case_rows(spark, without_broadcasts):
    rng = random.Random(2)
    tie_values = [-0.25, -1e-9, 0.0, 0.25]
    rows = [
        (n, rng.choices(tie_values, k=5), rng.choice([1, 1, 2, None]))
        for n in range(3, 90)
    ]
    rows += [(1, [0.5] * 5, 1), (2, [0.5] * 5, 1), rows[9], (90, [], 2), (91, [0.1], 3)]
    rows += [(92 + n, [1e15 * (n - 4) / 4] * 5, 4) for n in range(9)]
    invalid_vectors = [None, [0.1, None], [math.nan], [-math.inf], [1e300]]
    input_rows = [
        *rows,
        *((-1, vector, 1) for vector in invalid_vectors),
        (None, [0.1] * 9, 1),
    ]
    extra_columns = dict.fromkeys(
        ["vector", "code", "error", "labelled", "salt"], F.lit("extra")
    )

    compressed = compress_vectors(
        make_df(spark, input_rows, EMBEDDINGS_SCHEMA).withColumns(extra_columns),
        2,
        4,
        3,
    )

    codes, codebooks = quantize_brute_force(rows, 2, 4, 3)
    assert sorted(compressed.codes.collect(), key=lambda row: row.vec_id) == codes
    assert compressed.codebooks.tolist() == codebooks
    assert None in [code[3] for code in codes]


def test_round_trip_is_lossless_with_fewer_vectors_than_codebook_entries(spark):
    rows = [(n, [(n * i % 17 - 8) / 64 for i in range(4000)], None) for n in (1, 2, 3)]
    compressed = compress_vectors(make_df(spark, rows, EMBEDDINGS_SCHEMA), rounds=1)
    assert compressed.codebooks.shape == (8, 3, 500)
    assert sorted(reconstruct_vectors(compressed).collect()) == [
        row[:2] for row in rows
    ]


def test_empty_input_returns_no_codes(spark):
    assert compress_vectors(make_df(spark, [], EMBEDDINGS_SCHEMA)).codes.isEmpty()
