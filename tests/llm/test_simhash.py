from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from chargemart.llm import gray_index
from chargemart.llm.components import connected_components
from chargemart.llm.gray_index import GrayIndex, gray_rank
from chargemart.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    simhash_groups,
)
from chargemart.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lower_ascii,
    generate_text,
    collect_records,
    split_words,
)
from tests.support import physical_plan


def reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, has_edge):
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def generate_clustered_fingerprints(rng, count):
    fingerprints = [rng.getrandbits(63) for _ in range(8)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 3)))
        )
    return sorted(set(fingerprints))


def test_gray_rank_inverts_gray_code():
    ranks = np.random.default_rng(0).integers(2**64, size=100, dtype=np.uint64)
    assert (gray_rank(ranks ^ ranks >> 1) == ranks).all()


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_index_finds_exactly_the_pairs_within_hamming_distance(monkeypatch, distance):
    monkeypatch.setattr(gray_index, "FRONTIER_SIZE", 100)
    rng = Random(distance)
    fingerprints = generate_clustered_fingerprints(rng, 500) + [2**64 - 1] * 2
    buckets = rng.choices([-5, 0, 9], weights=[1, 30, 3], k=len(fingerprints) - 2) + [
        77,
        77,
    ]
    batches = GrayIndex(
        np.array(fingerprints, np.uint64), np.array(buckets)
    ).close_pairs(distance)
    assert sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch)) == [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if buckets[a] == buckets[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]


def test_oversized_buckets_preserve_connectivity(spark):
    fingerprints = generate_clustered_fingerprints(Random(1), 400)
    edges_df = link_fingerprints(
        create_small_df(spark, zip(fingerprints), "fingerprint long"), 2, bucket_rows=8
    )
    expected = reference_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 2
    )
    roots = dict(connected_components(edges_df).collect())
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_long_chain_and_star_graph_each_form_one_component(spark):
    chain = Random(2).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((node, 999) for node in range(500, 800)),
        (7, 7),
        (2000, 2000),
    ]
    roots = dict(
        connected_components(create_small_df(spark, edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(-49, 50), -50) | dict.fromkeys(
        [*range(501, 800), 999], 500
    )


def test_report_matches_brute_force(spark, tmp_path):
    rng = Random(3)
    texts = [generate_text(rng, size) for size in (1, 2, 3, 4, 900, 900, 40_000)] + [
        None,
        "",
        "É\u00a0x",
        "é\u00a0X",
    ]
    texts += [
        texts[4].upper(),
        *(f"{texts[4 + n % 2]} {generate_text(rng, n // 2 + 1)}" for n in range(24)),
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    hashes = [reference_simhash(text) for text in texts]
    roots = reference_connected_components(
        range(len(texts)), lambda a, b: (hashes[a] ^ hashes[b]).bit_count() <= 2
    )
    assert sorted(simhash_groups(spark, str(tmp_path)).collect()) == [
        (n, f"{hashes[n]:016x}", roots[n]) for n in roots
    ]
    assert len(set(roots.values())) < len(set(hashes))


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (5, "no id"), (None, "only without an id")]
    )
    groups = Counter(
        (row.doc_id, row.component_id)
        for row in near_duplicate_groups(docs_df).collect()
    )
    assert (
        groups[None, 901],
        groups[None, 5],
        groups[None, None],
        groups[904, 904],
    ) == (1, 1, 1, 3)
    deduplicated = Counter(
        (row["doc_id"], row["text"])
        for row in collect_records(drop_near_duplicates(docs_df))
    )
    assert deduplicated == Counter(
        [
            (901, None),
            (5, "no id"),
            (904, "é𝄞"),
            (904, "x"),
            (None, "only without an id"),
        ]
    )
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_duplicate_rows_are_reduced_before_single_shuffle(spark, tmp_path):
    rows = [(1, "a b c d"), *[(2, "a b c d")] * 500, (3, "other words")]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents"))
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(str(tmp_path / "documents"))
    )
    _, partial_limit, child_plan = physical_plan(deduplicated_df).partition(
        "row_number(), 1, Partial"
    )
    assert partial_limit and "Join" not in child_plan
    assert sorted(row["doc_id"] for row in collect_records(deduplicated_df)) == [1, 3]
