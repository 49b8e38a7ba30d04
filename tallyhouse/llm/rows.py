"""Helpers for keying rows and joining results back to them, regardless of their other columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import balanced_join, lookup_join, measure_skew

MAX_ID = 2**63 - 1
KEY_TYPE = "struct<id: long, variant: long>"

# Target load per salt value. Each salt value gets its own replica of the key's lookup row.
LOAD_PER_SALT = 32


def document_key(docs: DataFrame) -> Column:
    """Build a key that identifies and orders documents even if ids are duplicated or null.

    Null ids sort last. Rows with the same id but different text are distinct documents, ordered by
    text hash; rows with the same id and text are the same document. If all ids are unique, no
    tie-breaker is needed, so the hash is replaced with 0 to reduce shuffle size.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    has_unique_ids = docs.groupBy(doc_id).count().filter("count > 1").count() == 0
    variant = F.lit(0) if has_unique_ids else F.xxhash64(F.coalesce("text", F.lit("")))
    return F.struct(doc_id.alias("id"), variant.cast("long").alias("variant"))


def pack(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid name collisions with the added ``columns``."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unpack(packed: DataFrame, result_cols: Sequence[str] = ()) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing fields of the same name."""
    replaced = {name.lower() for name in result_cols}
    fields = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    return packed.select(
        *(F.col("row")[name].alias(name) for name in fields), *result_cols
    )


def join_lookup(
    packed: DataFrame, lookup: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left-join a computed lookup table with one row per key, using null-safe equality.

    A small lookup table is broadcast. Otherwise, hot keys are salted using ``salt_by``.
    """
    hashed = packed.withColumn("spread", F.xxhash64(salt_by))
    joined = lookup_join(hashed, lookup, key, "left", row_id="spread", nulls_match=True)
    return joined.drop("spread")


def salted_join(rows: DataFrame, lookup: DataFrame, key: str, row_id: str) -> DataFrame:
    """Join a large lookup table with one row per key, salting the hot keys in ``rows``."""
    return balanced_join(
        rows, lookup, key, left_crowding=measure_skew(rows, key, row_id)
    )


def salted_join_by_load(
    rows: DataFrame, lookup: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Join like ``salted_join``, but salt every key in proportion to its precomputed ``load``.

    Both sides must have ``load``, an upper bound on the key's row count, so skew is not measured.
    """
    num_salts = F.ceil(F.col("load") / LOAD_PER_SALT)
    salted = rows.withColumn("piece", F.pmod(F.xxhash64(row_id), num_salts))
    replicated = lookup.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Force a sort-merge join: the planner uses the pre-explode lookup size and might broadcast it.
    return salted.join(replicated.drop("load").hint("merge"), [key, "piece"]).drop(
        "piece"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` references it repeatedly or in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    updated = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated
    return updated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
