"""Synthetic texts and DataFrame helpers for tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import create_local_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  padded \n\n and\ttabbed \r\n",
    "no\xa0break\u2003em\u3000wide\u0085next \x1c\x1f separators \u2028 line \xa0 \u2003\n x",
    "It's they're WE'LL 'S ''s don't 1234 ½ ٣.5, x²,y.",
    "ΟΔΟΣ ΟΔΟΣ. İstanbul ǅ ß ﬁ e\u0301 \u0301x <\u0338 한국어 \u1100\u1161 日本語のテキスト",
    "👩\u200d👩\u200d👧 🇪🇸 \U0001fae9 \x00 \ufeff\ufffd \U000e0001",
    "<|endoftext|> a<|endoftext|>b  <|startoftext|>\n <|endoftext|><|endoftext|>",
    "<|ENDOFTEXT|> <|end",
    "a" * 5000 + " " + "=" * 3000 + " " * 300 + "ab" * 1000,
]

# Names that collide with output or intermediate columns, or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "size",
        "Spans",
        "ids",
        "place",
        "node",
        "kept",
        "host",
        "epoch",
        "spread",
    ),
    *(
        "_left_salt",
        "_right_source",
        "log_weight",
        "verdict",
        "fingerprint",
        "odd.name",
        "a b",
    ),
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with the rows distributed across three partitions."""
    return create_local_frame(spark, rows, schema).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that can expose name collision, quoting or map type bugs in an operator."""
    extra_columns = [F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )
