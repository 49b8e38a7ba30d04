"""Detection of near-duplicate cliques without all-pairs comparison.

Jaccard distance satisfies the triangle inequality. Texts within half the distance threshold of a
common text, their *hub*, are therefore within the threshold of each other. They form a *clique*
whose edge count follows from its size, which takes one comparison per text instead of one per pair.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import split_batch
from tallyhouse.llm.minhash import paired_jaccard
from tallyhouse.llm.rows import salted_join
from tallyhouse.runtime import materialize_and_clean_shuffle

_SLICE_BYTES = 2**19


def choose_hubs(members_df: DataFrame) -> DataFrame:
    """Assign a ``hub`` to each bucketed ``node`` and flag the chosen hubs with ``is_hub``.

    An original text shares the largest buckets with its near-duplicates. Of all nodes that share
    a bucket with a given node, the one with the highest total bucket ``load`` is therefore chosen
    as its hub. A poor choice only makes the clique smaller.
    """
    node_loads_df = members_df.groupBy("node").agg(F.sum("load").alias("pull"))
    hub_candidates_df = (
        members_df.join(node_loads_df, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("pull", "node")).alias("strongest"))
    )
    assignments_df = materialize_and_clean_shuffle(
        salted_join(members_df, hub_candidates_df, "bucket", "node")
        .groupBy("node")
        .agg(F.max("strongest").node.alias("hub"))
    )
    hubs_df = assignments_df.selectExpr("hub AS node", "true AS is_hub").distinct()
    return assignments_df.join(hubs_df, "node", "left").fillna({"is_hub": False})


def find_cliques(assignments_df: DataFrame, ngram: int, threshold: float) -> DataFrame:
    """Return each clique ``node``, its clique's minimum node (``root``) and its degree (``links``).

    ``assignments_df`` is the output of ``choose_hubs`` plus each node's ``text`` and ``copies``.
    Each edge within the clique counts once per copy of its target node.
    """

    @F.arrow_udf("double")
    def compute_similarity(texts: pa.Array, hub_texts: pa.Array) -> pa.Array:
        pairs = pa.record_batch({"text": texts, "hub_text": hub_texts})
        scores = [
            score
            for batch in split_batch(pairs, "text", _SLICE_BYTES)
            for sub_batch in split_batch(batch, "hub_text", _SLICE_BYTES)
            for score in paired_jaccard(sub_batch["text"], sub_batch["hub_text"], ngram)
        ]
        return pa.array(scores, pa.float64())

    assignments_df = materialize_and_clean_shuffle(assignments_df)
    hubs_df = assignments_df.filter("is_hub").selectExpr(
        "node AS hub", "text AS hub_text"
    )
    # Avoid a broadcast join: the number of hubs grows with the corpus and their texts can be long.
    matched_df = materialize_and_clean_shuffle(
        salted_join(assignments_df, hubs_df.hint("merge"), "hub", "node")
        .filter(compute_similarity("text", "hub_text") > (1 + threshold) / 2)
        .select("node", "hub", "copies")
    )
    totals_df = matched_df.groupBy("hub").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    cliques_df = salted_join(matched_df, totals_df, "hub", "node")
    return materialize_and_clean_shuffle(
        cliques_df.selectExpr("node", "root", "rows - copies AS links")
    )
