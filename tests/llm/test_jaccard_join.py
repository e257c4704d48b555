"""Test the trie-based Jaccard join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    split_lowercase_words,
    random_words,
)
from tests.sql import rows
from trug.llm.arrays import KeyIndex
from trug.llm.candidate_groups import FrequentShingles, build_postings
from trug.llm.components import connected_components
from trug.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from trug.llm.set_trie import find_similar_sets
from trug.llm.shingles import Similarity, shingle_sets
from trug.sources.tables import create_local_dataframe


def shingles(text, size):
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)
    } - {()}


def brute_force_similar_pairs(sets, threshold):
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and b and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    }


def component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = [low if root == high else root for root in roots]
    return roots


def near_duplicate_texts(seed):
    """Generate a large cluster, an edit chain, small clusters and short boilerplate-heavy texts."""
    rng = random.Random(seed)
    base, footer, chain_words = (
        random_words(rng, 70),
        random_words(rng, 25),
        random_words(rng, 120),
    )
    texts = [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(120)]
    texts += [chain_words := apply_random_edits(rng, chain_words, 2) for _ in range(25)]
    texts += [random_words(rng, rng.randint(0, 12)) + footer for _ in range(60)]
    for length in (2, 5, 9, 17, 31, 64, 130, 500):
        original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 25))
            for _ in range(6)
        ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@given(
    st.lists(st.sets(st.integers(-4, 9), min_size=1), min_size=1, max_size=25),
    st.sampled_from([0.3, 0.5, 0.8, 1.0]),
)
def test_trie_search_matches_brute_force(sets, threshold):
    all_indices = np.arange(len(sets))
    sorted_sets = [np.array(sorted(elements)) for elements in sets]
    matches = find_similar_sets(
        sorted_sets, all_indices, all_indices, Similarity(1, threshold)
    )
    actual = {
        (i, j) for i, similar_indices, _ in matches for j in similar_indices if i < j
    }
    assert actual == brute_force_similar_pairs(sets, threshold).keys()


@pytest.mark.parametrize("threshold", [0.4, 0.7, 0.85])
@pytest.mark.parametrize("frequent_from", [1, 5, 1000])
def test_similar_sets_share_a_blocking_key_for_any_frequency_cutoff(
    threshold, frequent_from
):
    sets = shingle_sets(pa.array(near_duplicate_texts(2)), 2)
    counts = Counter(np.concatenate(sets).tolist())
    frequent_keys = np.array(
        [key for key, count in counts.items() if count >= frequent_from], np.int64
    )
    frequent = FrequentShingles(KeyIndex(frequent_keys), np.arange(len(frequent_keys)))
    blocking_keys = [set() for _ in sets]
    for postings in build_postings(
        np.arange(len(sets)), sets, frequent, Similarity(2, threshold)
    ):
        for doc_id, key in zip(
            postings["doc_id"], postings.get("group", postings["signature"])
        ):
            blocking_keys[doc_id].add(key)
    pairs = brute_force_similar_pairs(
        [set(hashes.tolist()) for hashes in sets], threshold
    )
    assert len(pairs) > 500
    assert all(
        blocking_keys[i] & blocking_keys[j]
        for (i, j), jaccard in pairs.items()
        if jaccard < 1
    )


def test_splitting_groups_into_blocks_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("trug.operators.skew.MIN_HOT_ROWS", 10)
    texts = near_duplicate_texts(1) + EDGE_CASE_TEXTS * 2
    sets = [shingles(text, 3) for text in texts]
    pairs = brute_force_similar_pairs(sets, 0.8)
    join = JaccardJoin.of(
        documents(spark, texts), Similarity(3, 0.8), block_shingles=4000
    )

    roots = component_roots(len(texts), pairs)
    assert sorted(join.components().collect()) == list(
        zip(range(len(sets)), map(len, sets), roots)
    )
    canonical_ids = {sets.index(shingle_set) for shingle_set in sets}
    expected_pairs = {
        pair: jaccard
        for pair, jaccard in pairs.items()
        if canonical_ids.issuperset(pair)
    }
    assert {
        (row[0], row[1]): row.jaccard for row in join.pairs().collect()
    } == expected_pairs


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    words = [f"w{i}" for i in range(20)]
    long_text = random_words(random.Random(3), 300_000)
    cases = [
        (1, " ".join(words), 20, 1),
        (2, " ".join(words[:17]).upper(), 17, 1),
        (3, " ".join(words[4:]), 16, 3),
        (None, " ".join(words), 20, None),
        (4, "x y", 2, 4),
        (5, "z", 1, 4),
        (6, "x y", 2, 4),
        (6, "z", 1, 4),
        (6, "z", 1, 4),
        (7, " ".join(long_text), len(set(long_text)), 7),
        (8, " ".join([*long_text, "more"]), len(set(long_text)) + 1, 7),
    ]
    docs = documents(spark, [case[1] for case in cases], [case[0] for case in cases])
    actual = JaccardJoin.of(
        docs.withColumn("group", lit(0)), Similarity(1, 0.85)
    ).components()
    assert Counter(rows(actual)) == Counter(
        (doc_id, size, root) for doc_id, _, size, root in cases
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    texts = ["a b c", "A b  c", "d", "d", "", "", "a b c"]
    docs = documents(spark, texts, [2, 1, 3, 3, 4, 5, None])
    docs = docs.select(*[lit(0).alias(name) for name in ("row", "wanted", "a.b")], "*")
    expected = [(1, "A b  c"), (3, "d"), (4, ""), (5, ""), (None, "a b c")]
    assert rows(drop_near_duplicates(docs)) == [(0, 0, 0, *row) for row in expected]


def test_connected_components_resolves_long_chain_to_single_root(spark):
    nodes = random.Random(4).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(101, 100)]
    roots = connected_components(
        create_local_dataframe(spark, edges, "node LONG, root LONG")
    )
    assert sorted(roots.collect()) == [(node, 0) for node in range(1, 40)] + [
        (101, 100)
    ]
