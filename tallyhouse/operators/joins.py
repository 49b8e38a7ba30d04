"""Skew-resistant equi-joins.

Adaptive query execution only splits a skewed partition if both join inputs come directly from a
shuffle, and never on the nullable side of an outer join. These joins salt skewed keys instead. Only
rows with a skewed key are salted, and only their matches on the other side are replicated.
"""

import statistics
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime import materialize

# A key is skewed if it exceeds both an eighth of an average shuffle partition and a minimum row
# count, below which salting is not worth the overhead.
SKEWED_KEYS_PER_PARTITION = 8
MIN_SKEWED_ROWS = 50_000

# Salt buckets hash to arbitrary tasks, so make them this many times smaller than the skew
# threshold to even out the load.
SALTS_PER_THRESHOLD = 4

# A lookup key is salted if it produces more than this many output rows per matching row.
MAX_FAN_OUT = 32

# Rows are first counted by hash slot, so that no task has to emit all of its distinct keys.
SLOTS_PER_PARTITION = 16
MAX_SLOTS = 65_536

# Size limits for broadcasting a lookup table.
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 * 2**20

# A Bloom filter has blocks of four 64-bit words, and a key sets one bit in each word of one block.
# The bit array is capped at 32 MB and becomes ineffective above 128 keys per block.
FILTER_WORDS = 4
KEYS_PER_BLOCK = 32
MAX_BLOCKS = 2**20
MAX_FILTER_KEYS = 128 * MAX_BLOCKS

MAY_MATCH = "_may_match"


@dataclass(frozen=True)
class KeySkew:
    """Salt counts for the skewed keys of one join input, indexed by key hash.

    ``row_id`` names a column that is unique within each key. Its hash determines the salt, so
    partitioning is deterministic across task retries.
    """

    row_id: str = ""
    pieces: Mapping[int, int] = field(default_factory=dict)

    def with_pieces(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``_pieces``, the number of salt buckets for each row's key."""
        hashes_by_count = defaultdict(list)
        for key_hash, salt_count in sorted(self.pieces.items()):
            hashes_by_count[salt_count].append(str(key_hash))
        branches = " ".join(
            f"WHEN xxhash64({key}) IN ({', '.join(hashes)}) THEN {salt_count}"
            for salt_count, hashes in hashes_by_count.items()
        )
        return df.selectExpr("*", f"CASE {branches} ELSE 1 END AS _pieces")


@dataclass(frozen=True)
class FanOut:
    """Like ``KeySkew``, for any number of keys: ``pieces`` is a table of keys and salt counts."""

    row_id: str
    pieces: DataFrame

    def with_pieces(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``_pieces``, the number of salt buckets for each row's key."""
        # Pack the row into a struct, because the lookup join may add its own salt columns.
        packed_df = df.selectExpr(key, "struct(*) AS _row")
        lookup_df = self.pieces.toDF(key, "_count")
        joined_df = lookup_join(
            packed_df, lookup_df, key, "left", row_id="_row", nulls_match=True
        )
        return joined_df.selectExpr("_row.*", "coalesce(_count, 1) AS _pieces")


NO_SKEW = KeySkew()


def measure_skew(
    df: DataFrame, key: str, row_id: str, min_rows: int = MIN_SKEWED_ROWS
) -> KeySkew:
    """Find the skewed keys of a table; there are at most eight per shuffle partition.

    The first scan of the key column counts rows per hash slot. If any slots are oversized, a second
    scan counts the keys in them. The result only affects performance, so it can be measured on a
    raw table and reused for the cleaned one.
    """
    return measure_skew_by_column(df, [key], row_id, min_rows)[key]


def measure_skew_by_column(
    df: DataFrame, keys: Sequence[str], row_id: str, min_rows: int = MIN_SKEWED_ROWS
) -> dict[str, KeySkew]:
    """Measure skew for several key columns, sharing the first scan. See ``measure_skew``."""
    num_partitions = _get_shuffle_partitions(df)
    num_slots = min(num_partitions * SLOTS_PER_PARTITION, MAX_SLOTS)
    slot_exprs = [f"pmod(xxhash64({key}), {num_slots})" for key in keys]
    slots_df = df.selectExpr(
        f"posexplode(array({', '.join(slot_exprs)})) AS (column, slot)"
    )
    slot_counts = slots_df.groupBy("column", "slot").count().collect()

    def measure_column_skew(col_idx: int, key: str) -> KeySkew:
        sizes = {slot: count for idx, slot, count in slot_counts if idx == col_idx}
        threshold = max(
            sum(sizes.values()) / (num_partitions * SKEWED_KEYS_PER_PARTITION), min_rows
        )
        median_size = statistics.median(sizes.get(slot, 0) for slot in range(num_slots))
        hot_slots = [
            str(slot)
            for slot, size in sizes.items()
            if size > 1.25 * median_size + 0.75 * threshold
        ]
        if not hot_slots:
            return NO_SKEW
        candidates_df = df.filter(f"{slot_exprs[col_idx]} IN ({', '.join(hot_slots)})")
        salt_counts_df = _compute_salt_counts(
            candidates_df,
            f"xxhash64({key})",
            threshold,
            threshold / SALTS_PER_THRESHOLD,
        )
        return KeySkew(row_id, dict(salt_counts_df.collect()))

    return {key: measure_column_skew(col_idx, key) for col_idx, key in enumerate(keys)}


def measure_fan_out(df: DataFrame, key: str, row_id: str) -> KeySkew | FanOut:
    """Find all heavily duplicated keys in a table that should have one row per key.

    These keys multiply matching rows in a join, overloading a task well below the skew threshold.
    """
    salt_counts_df = _compute_salt_counts(df, key, MAX_FAN_OUT, MAX_FAN_OUT)
    return (
        NO_SKEW
        if salt_counts_df.isEmpty()
        else FanOut(row_id, materialize(salt_counts_df))
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_salt_counts(
    df: DataFrame, key: str, threshold: float, rows_per_salt: float
) -> DataFrame:
    """Compute a salt count for each key with more than ``threshold`` rows.

    Targets about ``rows_per_salt`` rows per salt bucket, up to a few buckets per shuffle partition.
    """
    max_salts = _get_shuffle_partitions(df) * SKEWED_KEYS_PER_PARTITION
    return (
        df.groupBy(F.expr(f"{key} AS _key"))
        .count()
        .filter(f"count > {threshold}")
        .selectExpr(
            "_key",
            f"int(pow(2, ceil(log2(least(count / {rows_per_salt}D, {max_salts}))))) AS _pieces",
        )
    )


def _add_salt(
    crowded: DataFrame,
    other: DataFrame,
    key: str,
    skew: KeySkew | FanOut,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    row_salt_sql = f"int(pmod(xxhash64({skew.row_id}), _pieces)) AS {salt_col}"
    all_salts_sql = f"explode(sequence(0, _pieces - 1)) AS {salt_col}"
    return (
        skew.with_pieces(crowded, key).selectExpr("*", row_salt_sql).drop("_pieces"),
        skew.with_pieces(other, key).selectExpr("*", all_salts_sql).drop("_pieces"),
    )


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    *,
    left_crowding: KeySkew = NO_SKEW,
    right_crowding: KeySkew | FanOut = NO_SKEW,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on ``key``, salting skewed keys. The result is the same as an unsalted join.

    ``how`` is ``inner``, ``left`` or ``anti``. The key must have the same type on both sides.
    """
    if how not in ("inner", "left", "anti"):
        raise ValueError(f"Unsupported join type: {how}")
    if how == "anti" and right_crowding.pieces:
        right = right.select(key).distinct()
        right_crowding = NO_SKEW

    join_keys = [key]
    if left_crowding.pieces:
        left, right = _add_salt(left, right, key, left_crowding, "_left_salt")
        join_keys.append("_left_salt")
    if not right_crowding.pieces:
        return join_on(left, right, join_keys, how, nulls_match=nulls_match).drop(
            "_left_salt"
        )

    # Each left row is replicated to every salt bucket of its key, and only the copy in bucket 0 may
    # be emitted as unmatched. A marker row suppresses it when all matches are in other buckets.
    right, left = _add_salt(right, left, key, right_crowding, "_piece")
    markers_df = right.filter("_piece > 0").selectExpr(
        *join_keys, "0 AS _piece", "false AS _is_partner"
    )
    flagged_df = right.withColumn("_is_partner", F.lit(True))
    flagged_df = flagged_df.unionByName(markers_df.distinct(), allowMissingColumns=True)
    return (
        join_on(left, flagged_df, [*join_keys, "_piece"], how, nulls_match=nulls_match)
        .filter("coalesce(_is_partner, _piece = 0)")
        .drop("_left_salt", "_piece", "_is_partner")
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    row_id: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a large table to a narrow, materialized lookup table with one row per key.

    A small lookup table is broadcast to avoid a shuffle. Otherwise the skewed keys of ``rows`` are
    salted.
    """
    if fits_broadcast(lookup_df):
        return join_on(
            rows, F.broadcast(lookup_df), [key], how, nulls_match=nulls_match
        )
    skew = measure_skew(rows, key, row_id)
    return balanced_join(
        rows, lookup_df, key, how, left_crowding=skew, nulls_match=nulls_match
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``lookup_df``.

    Only possible matches need to be shuffled for an exact join. Uses a broadcast Bloom filter of
    bounded size that treats null as a regular key. Both inputs are read twice, so they should be
    materialized. All rows count as possible matches if ``lookup_df`` is small enough to broadcast
    or too large for the filter. The key must have the same type on both sides.
    """
    return split_by_bloom_flag(with_bloom_flag(rows, lookup_df, key))


def with_bloom_flag(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Add the membership test of ``split_by_bloom_filter`` as a ``MAY_MATCH`` column.

    Columns derived between this call and ``split_by_bloom_flag`` are computed only once per row.
    """
    key_count = lookup_df.count()
    if not BROADCAST_ROWS < key_count <= MAX_FILTER_KEYS:
        return rows.withColumn(MAY_MATCH, F.lit(True))
    num_blocks = min(key_count // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    block_sql = (
        f"pmod(shiftright(xxhash64({key}), {6 * FILTER_WORDS}), {num_blocks}) AS _block"
    )
    masks = {
        f"_word_{n}": f"shiftleft(1L, int(shiftright(xxhash64({key}), {6 * n}) & 63))"
        for n in range(FILTER_WORDS)
    }
    bloom_df = lookup_df.groupBy(F.expr(block_sql)).agg(
        *(F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
    )
    joined_df = rows.selectExpr("*", block_sql).join(
        F.broadcast(materialize(bloom_df)), "_block", "left"
    )
    match_sql = " AND ".join(
        f"(zeroifnull({word}) & {mask}) != 0" for word, mask in masks.items()
    )
    return joined_df.select(*rows.columns, F.expr(match_sql).alias(MAY_MATCH))


def split_by_bloom_flag(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``with_bloom_flag`` output into possible matches and non-matches, dropping the flag."""
    return rows.filter(MAY_MATCH).drop(MAY_MATCH), rows.filter(f"NOT {MAY_MATCH}").drop(
        MAY_MATCH
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = True,
) -> DataFrame:
    """Join on shared key names, null-safe by default, and keep the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    operator = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{key} {operator} {alias}" for key, alias in aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether a materialized table is within the broadcast row and byte limits."""
    row_text = F.struct("*").cast("string")
    rows, size_bytes = lookup_df.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length(row_text)))
    ).first()
    return rows <= BROADCAST_ROWS and size_bytes <= BROADCAST_BYTES


def broadcast_if_small(lookup_df: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is within the row limit."""
    rows = lookup_df.count() if rows is None else rows
    return F.broadcast(lookup_df) if rows <= BROADCAST_ROWS else lookup_df
