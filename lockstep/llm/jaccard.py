"""Exact near-duplicate clustering: the connected components of a Jaccard similarity join on word shingles.

PartEnum signatures place every similar pair in a common *bucket*, and candidates are verified against
their full shingle sets. A bucket is never expanded into all its pairs. Its members are first compared
with one central member, which connects a near-duplicate cluster of any size in linear time. Only members
of buckets that still span multiple components are processed further, and a pair is verified only if it
crosses components and passes an exact overlap bound. Where many components share a hot shingle, as on
templated pages, the sets are split into bounded-size tiles and given further levels of signatures.
The components therefore match those of the full join, without enumerating the edges within a component.
"""

from __future__ import annotations

import logging
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.llm.batches import table_to_batch
from lockstep.llm.components import connected_components
from lockstep.llm.documents import (
    SHINGLE_WORDS,
    digest,
    materialize_with_row_ids,
    select_one_row_per_key,
    materialize,
    uniform,
    text_or_empty,
)
from lockstep.llm.overlap import OVERLAP_BOUNDS_SCHEMA, OverlapBounds
from lockstep.llm.partenum import SETS_SCHEMA, SetSignatures
from lockstep.llm.tally import with_corpus_totals
from lockstep.llm.tiles import Tile
from lockstep.operators.skew import salted_join
from lockstep.workspace import parallelism

logger = logging.getLogger(__name__)

SIMILARITY_PERCENT = 75

_PROBE_GROWTH = 64

# A shingle is hot if more than this many of its sets, and a majority of them, are outside its largest component.
_HOT_SHINGLE_THRESHOLD = 16
# A tile pairs two blocks of about _BLOCK_SHINGLES shingles each. Every set counts as at least _MIN_SET_SHINGLES.
_BLOCK_SHINGLES = 1 << 19
_MIN_SET_SHINGLES = 256


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``is_first`` and the text ``digest`` for each row.

    Text is ASCII-lowercased and split on ASCII whitespace. A document's set holds its distinct
    shingles, compared by 64-bit hash, or a single shingle of all its words if it is too short. Two
    documents are linked if their Jaccard similarity is at least ``percent`` percent. ``component_id`` is
    the smallest id in the connected component, and ``is_first`` flags the document with that id.

    Null, empty or blank text has an empty set and matches nothing. A null id becomes the component id
    only if the component has no other. Rows that share an id are evaluated on their own texts, and
    duplicate rows get the same result. Other columns are ignored, and empty input returns no rows.
    Very long texts are processed in full and need tens of times their size in memory.
    """
    if not 50 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "percent must be above 50 and at most 100, and a shingle at least one word"
        )
    rows = docs.select("doc_id", _text_digest(), text_or_empty().alias("text"))
    texts = materialize_with_row_ids(
        rows.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.first("text").alias("text")
        ),
        "node",
    )
    make_signatures = partial(SetSignatures, percent=percent, width=shingle_words)
    sets = materialize(
        with_corpus_totals(
            texts.select("node", "text"), ["node"], make_signatures, SETS_SCHEMA
        )
    )
    forest = _link(sets.filter("size(signatures) > 0"), percent)

    nodes = materialize(
        _with_roots(
            texts.drop("text").join(sets.select("node", "size"), "node"), forest
        )
    )
    canonical_docs = nodes.groupBy("root").agg(
        F.expr("min(struct(doc_id is null as unnamed, doc_id, digest)) as first")
    )
    labelled = salted_join(nodes, canonical_docs, ["root"], ["node"]).select(
        "digest", "size", "first"
    )
    return salted_join(
        materialize(rows.drop("text")), labelled, ["digest"], ["doc_id"]
    ).selectExpr(
        "doc_id",
        "size as n_shingles",
        "if(size = 0, doc_id, first.doc_id) as component_id",
        "size = 0 or (doc_id <=> first.doc_id and digest = first.digest) as is_first",
        "digest",
    )


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the one with the smallest id."""
    canonical_docs = near_duplicate_groups(docs, percent, shingle_words).filter(
        "is_first"
    )
    return select_one_row_per_key(
        docs,
        F.struct("doc_id", _text_digest()),
        canonical_docs.select(F.struct("doc_id", "digest")),
    )


def _text_digest() -> Column:
    return digest(text_or_empty()).alias("digest")


def _with_roots(nodes: DataFrame, forest: DataFrame) -> DataFrame:
    return nodes.join(forest, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _link(sets: DataFrame, percent: int) -> DataFrame:
    """Cluster the sets by similarity, returning the same format as ``connected_components``."""
    forest = connected_components(
        _verified(_pair_with_bucket_centres(sets), sets, percent)
    )
    pending = _filter_cross_component_prefixes(
        _with_roots(
            _build_prefix_index(_filter_cross_component_sets(sets, forest), percent),
            forest,
        )
    )
    probe_budget = _PROBE_GROWTH
    while not pending.isEmpty():
        hot_postings = pending.filter("is_crowded")
        pending = pending.filter("not is_crowded")
        # Each probe is compared with its candidates in other components and then dropped. A shingle is
        # resolved once every set outside its largest component has been probed or merged into it.
        is_probe = F.col("is_outsider") & (
            uniform("node") * F.col("outsiders") < probe_budget
        )
        edges = _verified(_pair_with_probes(pending, is_probe), sets, percent)
        if not hot_postings.isEmpty():
            edges = edges.union(_find_edges_in_tiles(hot_postings, sets, percent))
        if not edges.isEmpty():
            forest = connected_components(forest.union(edges))
        remaining = pending.filter(
            ~is_probe & (F.col("outsiders") > probe_budget)
        ).select("shingle", "node", "size", "room")
        pending = (
            remaining
            if remaining.isEmpty()
            else _filter_cross_component_prefixes(_with_roots(remaining, forest))
        )
        probe_budget *= _PROBE_GROWTH
    return forest


def _pair_with_bucket_centres(sets: DataFrame) -> DataFrame:
    """Pair each set with the centre (the member with the lowest ``oddness``) of each of its buckets."""
    rank = F.col("oddness") + uniform("node") * 1e-6
    members = sets.select(
        "node", rank.alias("rank"), F.explode("signatures").alias("signature")
    )
    centres = members.groupBy("signature").agg(
        F.min_by("node", "rank").alias("partner")
    )
    return salted_join(members, centres, ["signature"], ["node"]).filter(
        "node != partner"
    )


def _filter_cross_component_sets(sets: DataFrame, forest: DataFrame) -> DataFrame:
    """Keep the sets that share a signature with another component. Only these can merge components."""
    members = _with_roots(sets.select("node", "signatures"), forest).withColumn(
        "signature", F.explode("signatures")
    )
    shared_signatures = (
        members.groupBy("signature")
        .agg(F.expr("min(root) != max(root) as divided"))
        .filter("divided")
    )
    candidate_nodes = (
        salted_join(members, shared_signatures, ["signature"], ["node"])
        .select("node")
        .distinct()
    )
    return materialize(sets.select("node", "shingles").join(candidate_nodes, "node"))


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index over each set's rarest shingles.

    A posting is kept only if some set with that shingle is within its maximum partner size (``room``).
    """
    make_bounds = partial(OverlapBounds, percent=percent)
    bounds = materialize(
        with_corpus_totals(
            sets,
            ["node"],
            make_bounds,
            OVERLAP_BOUNDS_SCHEMA,
            row_bytes="8L * size(shingles)",
        )
    )
    min_sizes = bounds.groupBy("shingle").agg(F.min("size").alias("smallest"))
    return materialize(
        salted_join(bounds, min_sizes, ["shingle"], ["node"])
        .filter("room >= smallest")
        .drop("smallest")
    )


def _filter_cross_component_prefixes(postings: DataFrame) -> DataFrame:
    """Keep the postings whose shingle spans multiple components, flagging those outside the largest one.

    Among shingles with exactly the same sets, only the rarest is needed, as it gives each set its loosest size bound.
    """
    component_stats = postings.groupBy("shingle", "root").agg(
        F.expr("count(*) as members"),
        F.expr("bit_xor(xxhash64(node)) as membership"),
        F.expr("max(room) as room"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.expr("max(struct(members, root)).root as largest"),
        F.expr("sum(members) - max(members) as outsiders"),
        F.expr(
            f"sum(members) - max(members) > greatest(max(members), {_HOT_SHINGLE_THRESHOLD}) as is_crowded"
        ),
        F.expr("bit_xor(membership) as membership"),
        F.expr("max(room) as room"),
    )
    shared_shingles = materialize(
        shingle_stats.filter("outsiders > 0")
        .groupBy("membership", "largest", "outsiders", "is_crowded")
        .agg(F.max_by("shingle", "room").alias("shingle"))
    )
    joined = salted_join(postings, shared_shingles, ["shingle"], ["node"])
    return materialize(
        joined.selectExpr(
            *postings.columns,
            "root != largest as is_outsider",
            "outsiders",
            "is_crowded",
        )
    )


def _pair_with_probes(pending: DataFrame, is_probe: Column) -> DataFrame:
    """Generate candidate pairs for each probe, filtering by size first so incompatible sets are never joined."""
    probes = pending.filter(is_probe).selectExpr(
        "shingle", "struct(node, size, room, root) as probe"
    )
    sizes = pending.groupBy("shingle", "size").agg(F.max("room").alias("most_room"))
    probes_by_size = salted_join(probes, sizes, ["shingle"], ["probe"]).filter(
        "size <= probe.room and probe.size <= most_room"
    )
    return (
        salted_join(pending, probes_by_size, ["shingle", "size"], ["node"])
        .filter("root != probe.root and probe.size <= room")
        .selectExpr(
            "least(node, probe.node) as node", "greatest(node, probe.node) as partner"
        )
    )


def _find_edges_in_tiles(
    hot_postings: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Find edges that give each hot shingle's sets the same connectivity as an all-pairs comparison.

    Each set is shuffled once per tile it belongs to.
    """

    def find_tile_edges(members: pa.Table) -> pa.Table:
        batch = table_to_batch(members.sort_by("size"))
        sizes, roots, nodes = (
            batch[name].to_numpy() for name in ("size", "root", "node")
        )
        tile = Tile(
            batch["shingles"].flatten().to_numpy(), sizes, roots, percent
        ).link()
        # The first set is its own root, so its self-loop row is used to report the verified pair count.
        indices = np.append(0, np.flatnonzero(roots[tile.root] != roots))
        num_verified = (indices == 0) * tile.verified
        return pa.table(
            {
                "node": nodes[indices],
                "partner": nodes[tile.root[indices]],
                "verified": num_verified,
            }
        )

    weight = f"sum(greatest(size, {_MIN_SET_SHINGLES}))"
    block_counts = hot_postings.groupBy("shingle").agg(
        F.expr(f"least(ceil({weight} / {_BLOCK_SHINGLES}), count(*)) as blocks")
    )
    assignments = (
        salted_join(hot_postings, block_counts, ["shingle"], ["node"])
        .selectExpr(
            "*",
            "pmod(xxhash64(node), blocks) as own",
            "explode(sequence(0, blocks - 1)) as other",
        )
        .filter("own != other or blocks = 1")
        .selectExpr(
            "shingle",
            "least(own, other) * blocks + greatest(own, other) as tile",
            "node",
            "size",
            "root",
        )
    )
    members = salted_join(
        assignments,
        sets.select("node", "shingles"),
        ["node"],
        ["shingle", "tile"],
        like=hot_postings,
    )
    tiles = members.repartition(
        parallelism(sets.sparkSession), "shingle", "tile"
    ).groupBy("shingle", "tile")
    edges = materialize(
        tiles.applyInArrow(
            find_tile_edges, "node bigint, partner bigint, verified bigint"
        )
    )
    logger.info(
        "%d pairs were verified in tiles", edges.agg(F.sum("verified")).first()[0]
    )
    return edges.filter("node != partner").drop("verified")


def _verified(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the distinct (``node``, ``partner``) pairs that meet the Jaccard similarity threshold."""
    pairs = materialize(candidates.select("node", "partner").distinct())
    with_node_set = salted_join(
        pairs, sets.selectExpr("node", "shingles as one"), ["node"], ["partner"]
    )
    partner_sets = sets.selectExpr("node as partner", "shingles as other")
    is_similar = f"{100 + percent}L * size(array_intersect(one, other)) >= {percent}L * (size(one) + size(other))"
    with_both_sets = salted_join(
        with_node_set, partner_sets, ["partner"], ["node"], like=pairs
    )
    return materialize(with_both_sets.filter(is_similar).select("node", "partner"))
