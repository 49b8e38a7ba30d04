"""Self-join a corpus on the Jaccard similarity of word n-grams.

1. Documents with identical word sequences are deduplicated into a single *node*.
2. Nodes are shuffled by MinHash band hash. Nodes that share a hash form an LSH *bucket*. If several
   buckets have the same members, only the first is kept.
3. In oversized buckets, each node is compared with a hub text. Nodes close enough to the hub form a
   *clique*: they are all linked to each other, so no pairwise comparison is needed.
4. Oversized buckets are split into blocks, and each unresolved block pair is a *tile* processed by
   one task. A small bucket is a single tile. Tiles verify candidate pairs on full n-gram sets.
5. A tile emits one row per node, never per pair, with its link count in that tile and the smallest
   reachable node. The connected components of these rows are the near-duplicate clusters.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import to_list_array, releasing, split_batch
from tallyhouse.llm.cliques import choose_hubs, find_cliques
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.minhash import MAX_BANDS, Banding, jaccard_matrix, ngram_hashes
from tallyhouse.llm.rows import (
    KEY_TYPE,
    document_key,
    salted_join_by_load,
    pack,
    salted_join,
    unpack,
)
from tallyhouse.runtime import materialize_and_clean_shuffle, ship_library

# Compute signatures in text chunks of this size, so the hashes stay in the CPU cache.
_SKETCH_BYTES = 2**19

# A text occupies one block slot per this many n-grams.
_NGRAMS_PER_SLOT = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for linking documents.

    ``recall`` is the probability of finding a pair exactly at the threshold; it rises steeply for
    more similar pairs. ``max_hashes`` limits the signature length, and ``block_size`` limits how
    many texts one task compares.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_size: int = 512

    @property
    def banding(self) -> Banding:
        """The LSH band and row counts derived from these settings."""
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


DEFAULT_SIMILARITY = SimilarityConfig()


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return only ``doc_id``, ``class_id``, ``n_links`` and ``n_copies`` for each input row.

    ``n_links`` counts the other rows at or above the similarity threshold, and ``n_copies`` counts
    the subset with identical words. ``class_id`` is the smallest id in the row's cluster, which is
    a connected component of links. Cost is linear in the size of a large group of close variants of
    one text. Only more distant texts are compared with the whole group, distributed across tiles.

    Words are not normalized. A text shorter than one n-gram matches only identical words. Null,
    empty and blank texts all count as copies of each other, as do duplicate rows. A null id is
    treated as the largest 64-bit integer. Clusters with the same minimum id share a ``class_id``.
    """
    corpus = _Corpus(docs, config)
    edges = _find_all_links(corpus)
    roots = connected_components(edges)
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    clusters = (
        corpus.nodes.join(roots, "node", "left")
        .join(link_counts, "node", "left")
        .selectExpr(
            "digest",
            "coalesce(root, node).id AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "copies - 1 AS n_copies",
        )
    )
    return salted_join(corpus.sketches, clusters, "digest", "key").select(
        "doc_id", "class_id", "n_links", "n_copies"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the row with the smallest id in each ``jaccard_join`` cluster, unchanged.

    Ties are broken by the smallest row hash, and identical rows are deduplicated. Pairs already
    known to be in the same cluster are skipped, so cost is linear in the size of a large group of
    near-duplicates.
    """
    corpus = _Corpus(docs, config)
    block_size = config.block_size
    roots = connected_components(
        corpus.verify(_assign_diagonal_tiles(corpus.members, block_size))
    )
    if corpus.crowded.count():
        extra_edges = corpus.verify(
            _assign_unresolved_tiles(corpus.crowded, roots, block_size)
        )
        roots = connected_components(roots.unionByName(extra_edges.drop("links")))

    canonical_keys = corpus.nodes.join(roots, "node", "anti").select(
        F.col("node").alias("key")
    )
    dedup_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    ranked_df = pack(docs, key=corpus.key).withColumn(
        "place", F.row_number().over(dedup_window)
    )
    return unpack(
        ranked_df.filter("place = 1").join(
            materialize_and_clean_shuffle(canonical_keys), "key", "semi"
        )
    )


class _Corpus:
    """Document sketches, deduplicated nodes and LSH bucket memberships for a corpus."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig):
        ship_library(docs.sparkSession)
        self.similarity = config
        # Match the node key's field nullability, so joins don't add a cast and reshuffle the texts.
        self.key = document_key(docs).cast(KEY_TYPE)
        self.texts = docs.select("doc_id", self.key.alias("key"), "text")
        self.sketches = materialize_and_clean_shuffle(
            _compute_sketches(self.texts, config)
        )
        self.nodes = materialize_and_clean_shuffle(
            self.sketches.groupBy("digest").agg(
                F.min("key").alias("node"),
                F.count("*").alias("copies"),
                F.first("places").alias("places"),
                F.first("bands").alias("bands"),
            )
        )
        self.members = materialize_and_clean_shuffle(_bucket_members(self.nodes))
        self.crowded = self.members.filter(F.col("load") > config.block_size)

    def with_texts(self, nodes: DataFrame) -> DataFrame:
        """Add the ``text`` of each ``node``."""
        row_number = F.row_number().over(Window.partitionBy("node").orderBy("node"))
        texts = self.texts.selectExpr("key AS node", "text").withColumn(
            "place", row_number
        )
        return (
            texts.filter("place = 1")
            .drop("place")
            .join(materialize_and_clean_shuffle(nodes), "node")
        )

    def verify(
        self, assignments: DataFrame, cliques: DataFrame | None = None
    ) -> DataFrame:
        """Group nodes into tiles and verify the candidate pairs in each tile.

        Within a ``bucket``, a node goes to every tile that pairs its ``block`` with a block listed
        in ``meets``. Links within one of the ``cliques`` are not counted.
        """
        tiles = F.transform(
            "meets",
            lambda other_block: F.struct(
                "bucket",
                F.least("block", other_block).alias("low"),
                F.greatest("block", other_block).alias("high"),
                "block",
            ),
        )
        node_tiles = assignments.groupBy("node").agg(
            F.flatten(F.collect_list(tiles)).alias("tiles")
        )
        node_tiles = node_tiles.join(
            self.nodes.select("node", "copies", "bands"), "node"
        )
        clique_id = F.col("node")
        if cliques is not None:
            node_tiles = node_tiles.join(cliques, "node", "left")
            clique_id = F.coalesce("root", "node")
        config = self.similarity

        def verify_tile(tile: pa.Table) -> pa.Table:
            return _verify_tile(tile, config)

        return materialize_and_clean_shuffle(
            self.with_texts(node_tiles)
            .select(
                "node",
                clique_id.alias("clique"),
                "copies",
                "bands",
                "text",
                F.inline("tiles"),
            )
            .groupBy("bucket", "low", "high")
            .applyInArrow(verify_tile, f"node {KEY_TYPE}, root {KEY_TYPE}, links long")
        )


def _find_all_links(corpus: _Corpus) -> DataFrame:
    """Return ``node``, ``root`` and ``links`` rows that together count every link once."""
    config = corpus.similarity
    block_size = config.block_size
    small_buckets = corpus.members.filter(F.col("load") <= block_size)
    if not corpus.crowded.count():
        return corpus.verify(_assign_diagonal_tiles(small_buckets, block_size))
    hub_assignments = choose_hubs(corpus.crowded).join(
        corpus.nodes.select("node", "copies"), "node"
    )
    clique_links = find_cliques(
        corpus.with_texts(hub_assignments), config.ngram, config.threshold
    )
    cliques = clique_links.drop("links")
    diagonal_tiles = _assign_diagonal_tiles(
        _filter_mixed_buckets(small_buckets, cliques), block_size
    )
    unresolved_tiles = _assign_unresolved_tiles(
        corpus.crowded, cliques, block_size
    ).select(diagonal_tiles.columns)
    return corpus.verify(
        diagonal_tiles.unionByName(unresolved_tiles), cliques
    ).unionByName(clique_links)


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's word digest, size in block slots, and band hashes."""
    banding = config.banding

    @releasing
    def sketch_batches(batches):
        for batch in batches:
            for chunk in split_batch(batch, "text", _SKETCH_BYTES):
                ngrams, offsets = ngram_hashes(chunk["text"], config.ngram)
                band_hashes = banding.band_hashes(ngrams, offsets).ravel()
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "key": chunk["key"],
                        "digest": [
                            xxhash.xxh3_128_digest(ngrams[a:b])
                            for a, b in pairwise(offsets)
                        ],
                        "places": np.diff(offsets) // _NGRAMS_PER_SLOT + 1,
                        "bands": to_list_array(
                            band_hashes, np.arange(len(offsets)) * banding.bands
                        ),
                    }
                )

    return texts.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        sketch_batches,
        f"doc_id long, key {KEY_TYPE}, digest binary, places long, bands array<long>",
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each distinct multi-node bucket, with its total slots as ``load``."""
    node_buckets = nodes.select("node", "places", F.explode("bands").alias("bucket"))
    candidate_buckets = (
        node_buckets.groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            F.sum("places").alias("load"),
            F.bit_xor(F.xxhash64("node")).alias("members_hash"),
            F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("second_members_hash"),
        )
        .filter("members > 1")
        .groupBy("load", "members_hash", "second_members_hash")
        .agg(F.min_by("bucket", F.pmod("bucket", F.lit(MAX_BANDS))).alias("bucket"))
    )
    return salted_join(
        node_buckets, candidate_buckets.select("bucket", "load"), "bucket", "node"
    )


def _filter_mixed_buckets(members: DataFrame, cliques: DataFrame) -> DataFrame:
    """Keep the members of small buckets that are not fully contained in a single clique."""
    clique_id = F.coalesce("root", "node")
    mixed_buckets = (
        members.join(cliques, "node", "left")
        .groupBy("bucket")
        .agg((F.min(clique_id) != F.max(clique_id)).alias("is_mixed"))
        .filter("is_mixed")
    )
    return members.join(materialize_and_clean_shuffle(mixed_buckets), "bucket", "semi")


def _num_blocks(num_slots: Column, block_size: int) -> Column:
    return F.ceil(num_slots / block_size)


def _hash_to_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "bucket"), num_blocks)


def _assign_diagonal_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign each member to the single tile that compares its block with itself.

    Nodes hash to different blocks in each bucket, so a dense cluster still ends up connected.
    """
    block = _hash_to_block(_num_blocks(F.col("load"), block_size))
    return members.withColumns({"block": block, "meets": F.array(block)})


def _assign_unresolved_tiles(
    members: DataFrame, roots: DataFrame, block_size: int
) -> DataFrame:
    """Assign tiles that cover every pair in a bucket, except pairs within its largest cluster."""
    clustered_df = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    clustered_df = materialize_and_clean_shuffle(clustered_df)
    largest_clusters = (
        clustered_df.groupBy("bucket", "load", "root")
        .agg(F.sum("places").alias("places"))
        .groupBy("bucket", "load")
        .agg(F.max(F.struct("places", "root")).alias("largest"))
    )
    in_largest = F.col("root") == F.col("largest.root")
    largest_blocks = _num_blocks(F.col("largest.places"), block_size)
    other_blocks = _num_blocks(F.col("load") - F.col("largest.places"), block_size)
    block = F.when(in_largest, other_blocks + _hash_to_block(largest_blocks)).otherwise(
        _hash_to_block(other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, other_blocks).otherwise(other_blocks + largest_blocks) - 1,
    )
    unresolved_df = salted_join_by_load(
        clustered_df, largest_clusters, "bucket", "node"
    ).filter(other_blocks > 0)
    return unresolved_df.withColumns({"block": block, "meets": paired_blocks})


def _verify_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return the smallest reachable node and the linked row count for each linked node in a tile.

    A pair can appear in many tiles but is counted only once: in the tile for its two blocks in the
    first matching band. Pairs within the same clique are never counted.
    """
    keys = tile["node"].combine_chunks()
    tile = tile.take(
        np.lexsort([keys.field("variant").to_numpy(), keys.field("id").to_numpy()])
    )
    nodes, texts, bands = (
        tile[name].combine_chunks() for name in ("node", "text", "bands")
    )
    adjacency = jaccard_matrix(*ngram_hashes(texts, config.ngram)) >= config.threshold

    ids, variants = (field.to_numpy() for field in tile["clique"].flatten())
    count_mask = adjacency & ((ids[:, None] != ids) | (variants[:, None] != variants))
    if tile["low"][0] != tile["high"][0]:
        blocks = tile["block"].to_numpy()
        count_mask &= blocks[:, None] != blocks
    band_index = tile["bucket"][0].as_py() % MAX_BANDS
    for earlier_band in (
        bands.flatten().to_numpy().reshape(len(tile), -1).T[:band_index]
    ):
        count_mask &= earlier_band[:, None] != earlier_band

    link_counts = count_mask @ tile["copies"].to_numpy()
    nodes = pa.StructArray.from_arrays(nodes.flatten(), ["id", "variant"])
    result = pa.table(
        {
            "node": nodes,
            "root": nodes.take(_component_roots(adjacency)),
            "links": link_counts,
        }
    )
    return result.filter(adjacency.sum(axis=1) > 1)


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component.

    The adjacency matrix must be symmetric and reflexive.
    """
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        new_labels = np.where(adjacency, labels, len(adjacency)).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        np.minimum.at(new_labels, labels, new_labels.copy())
        labels = new_labels[new_labels]
