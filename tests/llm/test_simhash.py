"""Test SimHash fingerprints, the trie self-join and connected components against brute-force references."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hazecast.llm.components import find_component_roots
from hazecast.llm.hamming_trie import find_hamming_edges
from hazecast.llm.simhash import drop_near_duplicates, simhash_groups
from hazecast.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_colliding_columns,
    find_connected_components,
    documents,
    random_text,
    collect_tuples,
    sort_rows,
    words_of,
)


def plain_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def make_fingerprint_chains(seed: int, steps: int) -> list[int]:
    """Generate chains of signed fingerprints by repeatedly flipping 1 to 7 bits of an earlier fingerprint."""
    rng = Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(steps):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    return sorted({value - (value >> 63 << 64) for value in fingerprints})


def assert_same_components(
    spark, fingerprints: list[int], max_bits: int, **options
) -> list[tuple]:
    df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_tuples(find_hamming_edges(df, max_bits, **options))
    brute_force_edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_bits
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, brute_force_edges
    )
    return edges


@pytest.mark.parametrize("max_bits", [1, 3, 6])
def test_trie_join_components_match_brute_force(spark, max_bits):
    assert assert_same_components(
        spark, make_fingerprint_chains(max_bits, 1200), max_bits
    )


def test_splits_dense_cluster_across_deeper_nodes_without_emitting_all_pairs(
    spark, no_broadcasts
):
    cluster = [i << 48 for i in range(512)]
    edges = assert_same_components(
        spark, sorted({*cluster, *make_fingerprint_chains(0, 100)}), 3, node_size=100
    )
    assert (
        len(edges)
        < sum((a ^ b).bit_count() <= 3 for a, b in combinations(cluster, 2)) / 4
    )


def test_finds_components_of_path_star_and_random_graphs(spark):
    rng = Random(11)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((399, leaf) for leaf in range(200, 300)),
        (500, 500),
    ]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(150)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = find_component_roots(
        create_local_df(spark, [*edges, *edges, (None, 7)], "left long, right long")
    )
    assert dict(collect_tuples(roots.frame)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_simhash_groups_match_brute_force(spark):
    rng = Random(12)
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords\n",
        "ÉTÉ",
        "été",
        random_text(rng, 90_000),
    ]
    for _ in range(8):
        words = random_text(rng, 600).split()
        for _ in range(12):
            words[rng.randrange(600)] = "changed"
            texts += [" ".join(words)] * rng.randint(1, 2)
    fingerprints = dict(
        zip(rng.sample(range(-200, 200), len(texts)), map(plain_fingerprint, texts))
    )
    roots = find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ),
    )
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 3
        for doc_id, root in roots.items()
    )
    assert collect_tuples(
        simhash_groups(documents(spark, zip(fingerprints, texts)))
    ) == sort_rows(expected)


def test_large_table_plan_retains_one_row_per_group(spark, no_broadcasts):
    rows = [
        *((doc_id, "the same text again") for doc_id in range(5, 300)),
        (None, "the same text again"),
    ]
    rows += [
        (1, "a repeated row"),
        (1, "a repeated row"),
        (1, "another text"),
        (None, "alone"),
        (3, None),
        (2, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(documents(spark, rows), "repeated", "fingerprint")
    )
    expected = [
        (5, "the same text again"),
        (1, "a repeated row"),
        (1, "another text"),
        (None, "alone"),
        (2, ""),
    ]
    assert collect_tuples(deduplicated_df, "doc_id", "text", "repeated") == sort_rows(
        (*row, "repeated") for row in expected
    )


def test_handles_empty_input(spark):
    assert simhash_groups(documents(spark, [])).collect() == []
