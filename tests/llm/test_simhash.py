"""Tests for SimHash clustering against brute-force pairwise comparison."""

import random
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import queries
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.simhash import (
    SegmentRing,
    compute_fingerprints,
    cluster_fingerprints,
)
from tallyhouse.operators.combine import create_literal_df
from tests.llm.made_up_corpus import make_documents_df
from tests.support import rows, settings


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    groups = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            groups[a] != groups[b]
            and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in groups.items()
            }
    return groups


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        "One",
        "a  B\tc",
        "a b c d",
        "a b c d e",
        "É é x y z w",
        "go " * 9,
    ]
    actual = [
        value % 2**64
        for _, value in rows(compute_fingerprints(make_documents_df(spark, texts)))
    ]
    assert actual == list(map(simhash, texts))


@pytest.mark.parametrize("length", [2, 4, 6, 8])
def test_every_four_bit_difference_shares_a_bucket_and_passes_chain_filter(length):
    ring = SegmentRing(4)
    probes = ring.probes(length)
    for segments in combinations_with_replacement(range(9), 4):
        diff_bits = sum(
            1 << (64 * segment // 9 + i) for i, segment in enumerate(segments)
        )
        starts = np.array(
            [start for start, mask in probes if not diff_bits & mask], int
        )
        assert len(ring.near(np.full(len(starts), diff_bits, np.uint64), starts))


def test_probe_count_grows_with_corpus_size():
    counts = [
        len(SegmentRing(4).probes_for(n_rows))
        for n_rows in (10**6, 10**8, 10**10, 10**12)
    ]
    assert counts == [9, 18, 45, 126]


@pytest.mark.parametrize("distance, tile_rows", [(0, 512), (4, 512), (4, 16), (6, 64)])
def test_skewed_buckets_and_transitive_chains_match_brute_force(
    spark, many_tasks, distance, tile_rows
):
    rng = random.Random(distance)

    def flip_random_bits(value: int, n_bits: int, width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(width), n_bits))

    values = [rng.getrandbits(64)]
    for _ in range(150):
        values.append(
            flip_random_bits(values[-1], rng.choice([0, 2, 4, 4, 4, 4, 5, 7]))
        )
    values += [
        flip_random_bits(2**64 - 1, rng.randint(3, 9), width=28) for _ in range(350)
    ]
    fingerprints = dict(zip(rng.sample(range(10_000), len(values)), values))
    signed_rows = [
        (doc_id, (value ^ 2**63) - 2**63) for doc_id, value in fingerprints.items()
    ]
    fingerprints_df = create_literal_df(
        spark, signed_rows, "doc_id bigint, fingerprint bigint"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}):
        actual = (
            cluster_fingerprints(fingerprints_df, distance, tile_rows)
            .drop("fingerprint")
            .collect()
        )
    assert dict(actual) == brute_force_groups(fingerprints, distance)


def test_long_path_forms_one_connected_component(spark):
    edges_df = spark.range(5, 70).selectExpr("id", "id + 1 AS next")
    assert rows(connected_components(edges_df)) == [(node, 5) for node in range(6, 71)]


def test_near_dedup_query_matches_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    fingerprints = {row.doc_id: simhash(row.text) for row in docs}
    groups = brute_force_groups(fingerprints, 4)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert rows(queries.simhash_near_dedup(spark, sample_dir)) == expected
