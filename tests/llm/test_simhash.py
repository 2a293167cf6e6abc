from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from cohortwise.functions.sql import create_small_df
from cohortwise.llm import jobs, simhash
from cohortwise.llm.components import connected_components, spanning_edges
from tests.llm.corpus import (
    document,
    documents,
    edge_case_documents,
    prose,
    with_clashing_columns,
)

LONGS = st.integers(-(2**63), 2**63 - 1)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        if components.get(a, 0) is not components.get(b):
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components.update(dict.fromkeys(merged, merged))
    return {component for component in components.values() if len(component) > 1}


def pairs_within_distance(values, distance: int):
    return (
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= distance
    )


def reference_result(rows) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    components = reference_components(
        pairs_within_distance({fp for _, fp in fingerprints}, 3)
    )
    result = Counter()
    for doc_id, fingerprint in fingerprints:
        component = next(
            (nodes for nodes in components if fingerprint in nodes), {fingerprint}
        )
        ids = [
            other_id
            for other_id, fp in fingerprints
            if fp in component and other_id is not None
        ]
        result[doc_id, fingerprint, min(ids, default=None)] += 1
    return result


@pytest.mark.parametrize("coarse_points", [0, simhash.COARSE_GRID_POINTS])
def test_near_duplicates_are_grouped_transitively(spark, monkeypatch, coarse_points):
    monkeypatch.setattr(simhash, "COARSE_GRID_POINTS", coarse_points)
    words = prose(1, 1700).split()
    rows = [document(300 - n, " ".join(words[n : n + 1500])) for n in range(200)]
    actual = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert Counter((r[0], r[1] % 2**64, r[2]) for r in actual) == reference_result(rows)
    by_id = {row.doc_id: row.fingerprint % 2**64 for row in actual}
    assert (
        max((by_id[row.doc_id] ^ by_id[row.component_id]).bit_count() for row in actual)
        > 3
    )


def test_edge_case_documents_are_assigned_to_groups(spark):
    rows = edge_case_documents()
    actual = simhash.near_duplicate_groups(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert Counter((r[0], r[1] % 2**64, r[2]) for r in actual) == reference_result(rows)
    assert {row.component_size for row in actual if row.fingerprint == 0} == {4}


@pytest.mark.parametrize("segment_bits", [1, 2])
@pytest.mark.parametrize("distance", [1, 3, 4])
def test_connectivity_is_preserved_in_skewed_cells(
    spark, monkeypatch, distance, segment_bits
):
    monkeypatch.setattr(simhash, "POINTS_PER_BLOCK", 4)
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 500)
    rng, values = random.Random(distance), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]:
        flipped_bits = rng.sample(range(64), rng.randint(distance, distance + 1))
        values |= {centre, centre ^ sum(1 << bit for bit in flipped_bits)}
    values |= {0x5555_5555_5555_5555 ^ rng.getrandbits(18) << 46 for _ in range(400)}
    values = [value - 2**63 for value in values]
    nodes = create_small_df(spark, zip(values), "node bigint")
    edges = simhash.build_fingerprint_edges(nodes, distance, segment_bits).collect()
    assert reference_components(edges) == reference_components(
        pairs_within_distance(values, distance)
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    edges = simhash.build_fingerprint_edges(spark.range(2048).toDF("node")).collect()
    assert reference_components(edges) == {frozenset(range(2048))}
    assert len(edges) < 2048 * (11 + 55 + 165) / 2 / 10


@pytest.mark.parametrize(
    "segment_bits, pairs_per_meeting", [(2, 150_000), (1, 65_000_000)]
)
def test_unrelated_fingerprints_yield_few_candidate_pairs(
    spark, segment_bits, pairs_per_meeting
):
    num_nodes = 150_000
    nodes = spark.range(num_nodes).selectExpr("xxhash64(id) AS node")
    block_pairs = simhash.candidate_block_pairs(nodes, 3, segment_bits)
    num_comparisons = block_pairs.selectExpr(
        "sum(size(visitors) * size(residents))"
    ).first()[0]
    assert num_comparisons == pytest.approx(
        num_nodes**2 / 2 / pairs_per_meeting, rel=0.3
    )


@given(LONGS, LONGS)
def test_manhattan_distance_of_bit_counts_is_lower_bound_on_hamming_distance(a, b):
    counts = [
        [(value >> shift & 3).bit_count() for shift in range(0, 64, 2)]
        for value in (a, b)
    ]
    manhattan = sum(abs(x - y) for x, y in zip(*counts))
    point_a, point_b = simhash.to_grid_points(np.array([a, b])).tolist()
    assert (
        ((point_a ^ point_b) % 2**64).bit_count()
        == manhattan
        <= ((a ^ b) % 2**64).bit_count()
    )


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_spanning_edges_preserve_connected_components(edges):
    a, b = spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert reference_components(zip(a.tolist(), b.tolist())) == reference_components(
        edges
    )
    assert len(set(a)) == len(a)


def test_connected_components_of_path_and_star_graphs(spark):
    path = [*range(1, 300, 2), *range(300, 0, -2)]
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
    ]
    roots = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    ).collect()
    assert reference_components(roots) == reference_components(edges)
    assert len({root for _, root in roots}) == 2


def test_empty_table_has_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []


def test_sql_fingerprint_matches_python_fingerprint(spark):
    texts = [prose(n, n).title() for n in (2, 3, 4, 128, 129, 130, 257)] + [
        "same " * 400
    ]
    docs = documents(
        spark, edge_case_documents() + [document(*row) for row in enumerate(texts)]
    )
    hashed_df = docs.filter("text IS NOT NULL").withColumn(
        "expected", simhash.fingerprint("text")
    )
    rows = hashed_df.selectExpr(
        "expected", f"{simhash.fingerprint_sql('text')} AS found"
    ).collect()
    assert [row.found for row in rows] == [row.expected for row in rows]
