"""Mix sources so that each contributes its target share of the total word count.

Each document is hashed to a pseudorandom key. Sources are range-partitioned and sorted by key,
distributed prefix sums count the words before each document, and each source is cut off at its word
budget. A source smaller than its budget is upsampled with full epochs and a final partial epoch.

Only keys and sizes are sorted. One cutoff per source is joined back to the documents, so text is
not shuffled unless there are too many sources to broadcast. Everything runs as native Spark SQL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.rows import join_lookup, pack, unpack, with_text
from tallyhouse.llm.words import NON_SPACE, SPACE, word_count
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.ranking import rank_all
from tallyhouse.runtime import materialize, materialize_and_clean_shuffle

_RESULT_COLUMNS = ("size", "source_size", "target", "taken")


def round_robin_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = rank_all(
        materialize(docs.select("source").distinct()), [F.asc_nulls_last("source")]
    )
    index = ((F.col("sort_order") - 1) % len(pattern)).cast("int")
    return sources.select(
        "source", F.lit(list(map(float, pattern)))[index].alias("weight")
    )


def allocate_word_budgets(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target`` and ``taken`` to each document.

    The total budget is ``scale`` times the corpus word count, split by the ``weight`` of each
    ``source`` in ``weights``. A source's target is capped at ``max_epochs`` times its size. The
    excess is redistributed to the other sources by weight, or dropped if all are at their cap.
    ``taken`` is the number of words sampled from the document across all epochs. Its sum over a
    source equals the rounded target.

    Null is treated as a regular source. Sources with a missing, null or negative weight get no
    budget, and multiple weights for one source are summed. Null text has size 0. Duplicate rows
    (same id, source and text) all count and get the same allocation: if the cutoff falls on them,
    they split the remaining budget evenly, rounded down.
    """
    if scale < 0 or max_epochs <= 0:
        raise ValueError(
            "The scale must not be negative, and max_epochs must be positive"
        )
    keyed_df = pack(
        docs,
        source=F.col("source"),
        key=F.xxhash64(F.lit(seed), "doc_id", "text"),
        size=word_count(F.col("text")),
    )
    key_sizes = keyed_df.groupBy("source", "key").agg(
        F.sum("size").alias("size"), F.count("*").alias("copies")
    )
    partitioned_df = materialize_and_clean_shuffle(
        materialize_and_clean_shuffle(key_sizes)
        .repartitionByRange("source", "key")
        .withColumn("range", F.spark_partition_id())
    )
    partition_sizes = materialize(
        partitioned_df.groupBy("source", "range").agg(F.sum("size").alias("size"))
    )
    budgets = materialize(_source_budgets(partition_sizes, weights, scale, max_epochs))
    sampling_plan = join_on(
        budgets,
        _find_cutoffs(partitioned_df, partition_sizes, budgets),
        ["source"],
        "left",
    )

    partial_epoch_words = (
        F.when(F.col("key") < F.col("cut_key"), F.col("size"))
        .when(F.col("key") == F.col("cut_key"), F.least("size", "cut_words"))
        .otherwise(0)
    )
    joined_df = join_lookup(
        keyed_df, materialize(sampling_plan), "source", F.col("key")
    )
    allocated_words = F.col("epochs") * F.col("size") + partial_epoch_words
    return unpack(joined_df.withColumn("taken", allocated_words), _RESULT_COLUMNS)


def mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed corpus, with one row per document and zero-based ``epoch`` it is sampled in.

    Allocations come from ``allocate_word_budgets``. The document at a source's cutoff is truncated
    after its last allocated word. Documents with no words are dropped.
    """
    required_cols = {name: F.col(name) for name in ("doc_id", "source", "text")}
    allocated_df = allocate_word_budgets(
        pack(docs, **required_cols), weights, scale, max_epochs, seed
    )
    epochs = F.when(
        F.col("taken") > 0, F.sequence(F.lit(0), F.expr("(taken - 1) div size"))
    )
    exploded_df = allocated_df.withColumn("epoch", F.explode(epochs))

    remaining_words = F.col("taken") - F.col("epoch") * F.col("size")
    text = F.when(
        remaining_words < F.col("size"),
        _truncate_to_words(F.col("text"), remaining_words),
    ).otherwise(F.col("text"))
    truncated_df = exploded_df.withColumn("row", F.col("row").withField("text", text))
    return with_text(unpack(truncated_df, ["epoch"]), F.col("text"))


def _source_budgets(
    partition_sizes: DataFrame, weights: DataFrame, scale: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target and split it into full ``epochs`` and a word ``remainder``."""
    valid_weights = weights.filter("weight > 0 AND NOT isnan(weight)")
    weights = valid_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = partition_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    sources = join_on(source_sizes, weights, ["source"], "left").withColumns(
        {
            "weight": F.zeroifnull("weight"),
            "room": F.col("source_size") * float(max_epochs),
        }
    )
    sources = materialize(sources)
    total_budget = scale * sources.agg(F.zeroifnull(F.sum("source_size"))).first()[0]

    target = F.least("room", F.col("weight") * _words_per_weight(sources, total_budget))
    budget = F.least(F.round(target).cast("long"), F.floor("room"))
    return sources.withColumns({"target": target, "budget": budget}).selectExpr(
        "source",
        "source_size",
        "target",
        "budget div greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS remainder",
    )


def _words_per_weight(sources: DataFrame, total_budget: float) -> float:
    """Return the words per unit of weight after redistributing the excess from capped sources.

    This is water-filling: sources reach their cap in order of capacity per unit of weight. Capping
    any prefix and splitting the remaining budget never overestimates the result, and the correct
    prefix gives it exactly, so the result is the maximum over all prefixes.
    """
    sort_keys = [F.col("room") / F.col("weight"), "source"]
    ranked_df = rank_all(
        sources.filter("weight > 0"), sort_keys, accumulate=["room", "weight"]
    )
    remaining_budget = total_budget - (F.col("room_running") - F.col("room"))
    remaining_weight = F.expr("greatest(weight_total - weight_running, 0) + weight")
    return ranked_df.agg(
        F.zeroifnull(F.max(remaining_budget / remaining_weight))
    ).first()[0]


def _find_cutoffs(
    partitioned_df: DataFrame, partition_sizes: DataFrame, budgets: DataFrame
) -> DataFrame:
    """Find the cutoff key and its per-row word allocation for each source with a remainder.

    Uses a two-level prefix sum: across a source's range partitions, then within the partition that
    contains the cutoff.
    """
    contains_cutoff = "before < remainder AND remainder <= before + size"
    cutoff_partitions = (
        join_on(partition_sizes, budgets.select("source", "remainder"), ["source"])
        .withColumn("before", _word_prefix_sum("range"))
        .filter(contains_cutoff)
        .selectExpr("source", "range", "remainder - before AS remainder")
    )
    # Combine source and range into one join key, so it can be salted like any other skewed key.
    join_key = F.struct("source", "range")
    lookup = materialize(
        cutoff_partitions.select(join_key.alias("stretch"), "remainder")
    )
    return (
        join_lookup(
            partitioned_df.withColumn("stretch", join_key),
            lookup,
            "stretch",
            F.col("key"),
        )
        .filter("remainder IS NOT NULL")
        .withColumn("before", _word_prefix_sum("key"))
        .filter(contains_cutoff)
        .selectExpr(
            "source", "key AS cut_key", "(remainder - before) div copies AS cut_words"
        )
    )


def _word_prefix_sum(order_col: str) -> Column:
    window = (
        Window.partitionBy("source")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum("size").over(window))


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    words_with_whitespace = F.split(text, f"(?<={NON_SPACE})(?={SPACE})")
    return F.array_join(F.slice(words_with_whitespace, 1, num_words.cast("int")), "")
