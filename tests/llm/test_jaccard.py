"""Test that the Jaccard similarity join finds the same connected components as a brute-force comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lockstep.llm import jaccard
from lockstep.llm.components import connected_components
from lockstep.llm.partenum import SetSignatures, build_shingle_sets
from lockstep.llm.tiles import Tile
from tests.builders import row_multiset, table
from tests.llm.corpus import (
    make_documents,
    mutate_text,
    no_documents,
    make_edge_case_documents,
    generate_text,
    shingles_of,
)


def find_similar_pairs(sets, percent=75):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]


def reference_component_ids(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]


def get_selected_signatures(texts, percent=75, width=5):
    set_signatures = SetSignatures(
        pa.record_batch({"node": range(len(texts)), "text": texts}), percent, width
    )
    _, inverse, counts = np.unique(
        set_signatures.hashes, return_inverse=True, return_counts=True
    )
    report = set_signatures.report(counts[inverse])
    assert report["size"].tolist() == [len(shingles_of(text, width)) for text in texts]
    return [set(signatures) for signatures in report["signatures"].to_pylist()]


@pytest.mark.parametrize("percent", [51, 75, 90, 100])
@pytest.mark.parametrize("universe", [3, 6, 11, 20, 40, 150])
def test_every_similar_pair_shares_a_selected_signature(percent, universe):
    rng, texts = random.Random(universe), []
    for cluster in range(12):
        for _ in range(20):
            keep_probability = rng.uniform(0.6, 1.05)
            texts.append(
                " ".join(
                    f"{cluster}-{word}"
                    for word in range(universe)
                    if rng.random() < keep_probability
                )
            )
    signatures = get_selected_signatures(texts, percent, width=1)
    pairs = find_similar_pairs([shingles_of(text, 1) for text in texts], percent)
    assert pairs and all(signatures[i] & signatures[j] for i, j in pairs)


def test_pairs_exactly_at_the_threshold_share_a_signature_at_every_size():
    texts = []
    for scale in range(1, 150):
        for start, stop in (
            (0, 3 * scale),
            (0, 4 * scale),
            (10 * scale, 17 * scale),
            (11 * scale, 18 * scale),
        ):
            texts.append(" ".join(f"{scale}-{word}" for word in range(start, stop)))
    signatures = get_selected_signatures(texts, width=1)
    assert all(left & right for left, right in zip(signatures[::2], signatures[1::2]))


def test_shared_boilerplate_produces_no_candidates():
    assert not any(
        get_selected_signatures(
            [
                f"{generate_text(0, 60)} {generate_text(seed, 150)}"
                for seed in range(1, 200)
            ]
        )
    )


@pytest.mark.parametrize("edges_per_task", [1_000_000, 30])
def test_connected_components_handles_chains_stars_and_cycles(spark, edges_per_task):
    rng, nodes = random.Random(1), list(range(200))
    rng.shuffle(nodes)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], node) for node in nodes[50:120]),
    ]
    edges += [tuple(rng.sample(nodes[120:], 2)) for _ in range(40)]
    rng.shuffle(edges)
    result_df = connected_components(
        table(spark, edges, "a bigint, b bigint").repartition(5), edges_per_task
    )
    expected = [
        (node, root)
        for node, root in enumerate(reference_component_ids(200, edges))
        if node != root
    ]
    assert sorted(row_multiset(result_df).elements()) == expected


def test_near_duplicate_groups_match_brute_force(spark, in_many_blocks, monkeypatch):
    monkeypatch.setattr(jaccard, "_PROBE_GROWTH", 12)
    base = generate_text(1, 120)
    words = generate_text(2, 700).split(" ")
    texts = (
        [base] * 30
        + [base.upper()]
        + [mutate_text(base, seed, seed % 7) for seed in range(60)]
    )
    texts += [" ".join(words[start : start + 130]) for start in range(0, 400, 13)]
    texts += [
        f"{generate_text(3, 100)} {generate_text(seed, 13 + seed % 9)}"
        for seed in range(10, 50)
    ]
    texts += [generate_text(seed, seed % 40) for seed in range(100, 160)] + [
        "a b c",
        "A  b\nc",
        "a b",
        "",
        "",
        None,
    ]
    random.Random(0).shuffle(texts)
    shingle_sets = [shingles_of(text) for text in texts]
    expected = zip(
        range(len(texts)),
        map(len, shingle_sets),
        reference_component_ids(len(texts), find_similar_pairs(shingle_sets)),
    )
    result_df = jaccard.near_duplicate_groups(make_documents(spark, texts)).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert sorted(row_multiset(result_df).elements()) == list(expected)


def test_large_near_duplicate_group_avoids_all_pairs_verification(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard._verified

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.select("node", "partner").distinct().count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    texts = [mutate_text(generate_text(1, 200), seed, seed % 10) for seed in range(900)]
    expected = set(
        reference_component_ids(
            len(texts),
            find_similar_pairs([set(map(hash, shingles_of(t))) for t in texts]),
        )
    )
    assert {
        row.doc_id
        for row in jaccard.drop_near_duplicates(make_documents(spark, texts)).collect()
    } == expected
    assert 100 < len(expected) and sum(candidate_counts) < 25 * len(texts)


def make_templated_corpus(num_docs, values=10):
    """Return texts from a 200-word template with 12 slots, and edges between texts that differ in at most 5 slots."""
    slots = np.random.default_rng(values).integers(values, size=(num_docs, 12))
    words = np.tile(np.array([f"word{i}" for i in range(200)], object), (num_docs, 1))
    words[:, 10:200:16] += slots.astype(str).astype(object) + "!"
    edges = np.argwhere(np.triu((slots[:, None] != slots).sum(axis=2) <= 5, 1)).tolist()
    return [" ".join(doc_words) for doc_words in words], edges


def cluster_in_tile(texts, percent=75, width=5):
    """Cluster the texts in one tile and return the smallest index in each text's connected component."""
    order = np.argsort([len(shingles_of(text, width)) for text in texts], kind="stable")
    tile = Tile(
        *build_shingle_sets(pa.array(texts).take(order), width), order, percent
    ).link()
    return reference_component_ids(
        len(texts), zip(order.tolist(), order[tile.root].tolist())
    )


@pytest.mark.parametrize("percent", [51, 75, 90, 100])
@pytest.mark.parametrize("universe", [5, 14, 24, 60])
def test_additional_signature_levels_preserve_components(percent, universe):
    rng = random.Random(universe)
    keep_probability = (
        1.2 * (percent / 100) ** 2 / (1 + (percent / 100) ** 2) + universe / 400
    )
    texts = [
        " ".join(
            f"w{word}" for word in range(universe) if rng.random() < keep_probability
        )
        or "w0"
        for _ in range(150)
    ]
    expected = reference_component_ids(
        len(texts),
        find_similar_pairs([shingles_of(text, 1) for text in texts], percent),
    )
    assert cluster_in_tile(texts, percent, width=1) == expected


def test_templated_corpus_matches_brute_force_with_subquadratic_comparisons(
    spark, caplog, monkeypatch
):
    original_verify = jaccard._verified
    comparisons = []

    def verify_spy(candidates, *args):
        comparisons[-1] += candidates.select("node", "partner").distinct().count()
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    for num_docs in (500, 2000):
        texts, edges = make_templated_corpus(num_docs)
        comparisons.append(0)
        with caplog.at_level("INFO", jaccard.logger.name):
            result_df = jaccard.near_duplicate_groups(
                make_documents(spark, texts)
            ).select("doc_id", "component_id")
        assert sorted(row_multiset(result_df)) == list(
            enumerate(reference_component_ids(num_docs, edges))
        )
        comparisons[-1] += sum(
            record.args[0]
            for record in caplog.records
            if record.name == jaccard.logger.name
        )
        caplog.clear()
    assert (
        0 < comparisons[1] < 3.2**2 * comparisons[0]
        and comparisons[1] < 0.05 * 2000 * 1999 / 2
    ), comparisons


def test_candidate_group_spanning_multiple_tiles_preserves_components(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(jaccard, "_BLOCK_SHINGLES", 4000)
    texts, edges = make_templated_corpus(200, values=5)
    result_df = jaccard.near_duplicate_groups(make_documents(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert sorted(row_multiset(result_df)) == list(
        enumerate(reference_component_ids(len(texts), edges))
    )
    assert (
        sorted(map(tuple, edges))
        == find_similar_pairs(list(map(shingles_of, texts)))
        != []
    )


def test_edge_case_rows_keep_their_columns_and_duplicate_rows_are_removed(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        docs.select("doc_id", "text").distinct()
    )
    assert jaccard.near_duplicate_groups(no_documents(spark)).count() == 0
