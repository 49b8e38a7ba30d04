"""Fuzzy matching of codes within edit distance 1, using deletion keys instead of a cross join.

Two distinct codes are one edit apart if and only if deleting a character from one gives the other,
or deleting the same position from both gives the same string. Each code therefore emits keys for
every character, and an equi-join on those keys finds all matches. Known codes are aggregated by key
before the join, so many similar codes collapse into one row.

Each key encodes its string as a 128-bit tabulation hash: the XOR of the hashes of its
(position, character) pairs. Cumulative XORs produce all keys of a code in one pass, so compute and
shuffle size are linear in the code's length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import canonical_code
from tallyhouse.runtime import materialize_all

# A join key is a string hash plus an edit type. Positive values are substitution positions.
_SAME = 0
_KNOWN_IS_LONGER = -1
_UNKNOWN_IS_LONGER = -2
_JOIN_KEYS = ["hash_0", "hash_1", "edit"]


def nearest_codes(
    unknown_df: DataFrame, known_df: DataFrame, code_col: str
) -> DataFrame:
    """Match distinct unknown codes to distinct known codes, ignoring case and padding.

    Returns the unknown rows that have a known code at edit distance 0 or 1, with the smallest
    ``distance``, the ``candidate_count`` at that distance and the lowest candidate as ``match``.
    """
    # Key rows carry a surrogate ID instead of the code. IDs of known codes follow their sort order.
    indexed_dfs = (
        df.withColumn("_code", F.monotonically_increasing_id())
        for df in (unknown_df, known_df.select(code_col).orderBy(code_col))
    )
    queries_df, known_df = materialize_all(*indexed_dfs)
    probes_df = _build_deletion_keys(
        queries_df, code_col, shortened=_UNKNOWN_IS_LONGER, whole=_KNOWN_IS_LONGER
    )
    candidates_df = (
        _build_deletion_keys(
            known_df, code_col, shortened=_KNOWN_IS_LONGER, whole=_UNKNOWN_IS_LONGER
        )
        .groupBy(*_JOIN_KEYS)
        .agg(F.expr("count(*) AS candidates"), F.expr("min(_code) AS lowest"))
    )
    exact_filter = f"FILTER (WHERE edit = {_SAME})"
    # Force a sort-merge join: Spark's size estimates ignore the per-character explode, which makes
    # a broadcast unsafe.
    matches_df = (
        probes_df.join(candidates_df.hint("merge"), _JOIN_KEYS)
        .groupBy("_code")
        .agg(
            F.expr(f"coalesce(min(lowest) {exact_filter}, min(lowest)) AS _match"),
            F.expr(f"min(if(edit = {_SAME}, 0, 1)) AS distance"),
            F.expr(
                f"coalesce(sum(candidates) {exact_filter}, sum(candidates)) AS candidate_count"
            ),
        )
    )
    return (
        matches_df.join(queries_df, "_code")
        .join(known_df.selectExpr("_code AS _match", f"{code_col} AS match"), "_match")
        .select(*unknown_df.columns, "match", "distance", "candidate_count")
    )


def _build_deletion_keys(
    df: DataFrame, code_col: str, shortened: int, whole: int
) -> DataFrame:
    """Generate join keys for each full code and each of its single-character deletions.

    The full code is produced by deleting a sentinel prepended at position 0. Deleting any character
    of a run such as ``AAA`` gives the same string, so only the first emits a length-changing key.
    This ensures that two codes at distance 1 share exactly one key.
    """
    window = "PARTITION BY _code ORDER BY at"
    frame_prefix = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND"

    def build_deletion_hash(seed: int) -> str:
        def xor(position: str, frame_end: str) -> str:
            char_hash = f"if(at > 0, xxhash64({seed}, {position}, letter), 0)"
            return f"bit_xor({char_hash}) OVER ({frame_prefix} {frame_end})"

        prefix = xor("at", "1 PRECEDING")
        suffix = (
            f"{xor('at - 1', 'UNBOUNDED FOLLOWING')} ^ {xor('at - 1', 'CURRENT ROW')}"
        )
        return f"if(at = 0, {xor('at', 'UNBOUNDED FOLLOWING')}, {prefix} ^ {suffix}) AS hash_{seed}"

    edits_sql = f"""
        CASE
            WHEN at = 0 THEN array({_SAME}, {whole})
            WHEN at > 1 AND letter = lag(letter) OVER ({window}) THEN array(at)
            ELSE array(at, {shortened})
        END
    """
    prefixed_code = F.concat(F.lit("^"), canonical_code(F.col(code_col)))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_partitions, "_code")
        .select("_code", F.posexplode(F.split(prefixed_code, "")).alias("at", "letter"))
        .selectExpr(
            "_code",
            build_deletion_hash(0),
            build_deletion_hash(1),
            f"{edits_sql} AS edits",
        )
        .selectExpr("* EXCEPT (edits)", "explode(edits) AS edit")
    )
