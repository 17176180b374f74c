import random

import pytest
import xxhash

from orderhouse.llm.anchors import link_fingerprints
from orderhouse.llm.queries import near_duplicate_groups
from orderhouse.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    collect_by_id,
    documents,
    open_corpus,
    random_text,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, x in fingerprints.items()
        for b, y in fingerprints.items()
        if a < b and ((x ^ y) % 2**64).bit_count() <= max_distance
    ]


def flip_random_bits(rng, value, num_bits):
    mask = sum(1 << bit for bit in rng.sample(range(64), num_bits))
    return ((value + 2**63) ^ mask) - 2**63


def assert_links_connect_close_pairs(spark, values, max_distance, **options):
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints, max_distance, **options).collect()
    expected = find_close_pairs(dict(zip(values, values)), max_distance)
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, expected)
    return edges, expected


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 5])
def test_anchor_components_match_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    centres = [rng.randrange(-(2**63), 2**63) for _ in range(400)] + [0, -1]
    neighbours = [
        flip_random_bits(rng, value, max_distance + n % 2)
        for n, value in enumerate(centres)
    ]
    assert_links_connect_close_pairs(
        spark, sorted({*centres, *neighbours}), max_distance
    )


def test_splitting_skewed_anchor_preserves_connectivity(spark, as_if_large):
    rng = random.Random(0)
    fingerprints = {rng.getrandbits(31) << 31 | 12345 for _ in range(60)}
    fingerprints |= {
        value ^ sum(1 << bit for bit in rng.sample(range(31, 62), 4))
        for value in fingerprints
    }
    assert_links_connect_close_pairs(spark, sorted(fingerprints), 4, tile_side=32)


def test_near_duplicate_cluster_does_not_emit_all_pairs(spark):
    edges, pairs = assert_links_connect_close_pairs(spark, list(range(1024)), 4)
    assert len(edges) < len(pairs) / 5


def test_rejects_excessive_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        link_fingerprints(spark.range(1).toDF("fingerprint"), 20)


def test_short_texts_ties_and_whitespace(spark):
    texts = [
        None,
        " \t",
        "One",
        "a b c d e",
        "A\vB\r\nC  D E",
        "É a\u00a0b",
        "x y z w " * 9,
    ]
    rows = collect_by_id(group_near_duplicates(documents(spark, texts)))
    assert [rows[n].fingerprint % 2**64 for n in range(7)] == list(
        map(plain_fingerprint, texts)
    )
    assert [rows[n].component_id for n in range(7)] == [0, 0, 2, 3, 3, 5, 6]


def test_deduplicates_edge_case_rows(spark, as_if_large):
    long_text = random_text(0, 300_000)
    expected = [
        (1, None),
        (3, long_text),
        (5, "twice"),
        (5, "same id"),
        (7, "a b"),
        (None, "no id"),
    ]
    duplicates = [
        (2, ""),
        (4, f"{long_text} more"),
        (5, "twice"),
        (None, "a b"),
        *[(9, "A B")] * 20,
    ]
    docs = with_conflicting_columns(documents(spark, duplicates + expected))
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert sorted((row[:2] for row in result.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    texts = open_corpus(data_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts}
    components = reference_connected_components(
        fingerprints, find_close_pairs(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(near_duplicate_groups(spark, data_dir).collect()) == sorted(expected)
