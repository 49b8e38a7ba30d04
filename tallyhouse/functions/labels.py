"""Free-text label normalisation and calendar month formatting."""

from collections.abc import Iterable, Mapping
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.cells import strip

_CAPITALISED_WORDS = r"^\p{Lu}\p{Ll}*+(?: \p{Lu}\p{Ll}*+)*+\z"
_LETTERS_AND_SPACES = r"^[\p{L} ]*+\z"


def canonical_label(cell: Column) -> Column:
    """Trim a label and capitalise each run of letters: ``audio_hogar`` becomes ``Audio_Hogar``.

    ``initcap`` only treats spaces as word boundaries, so other text is capitalised run by run.
    """
    runs = F.regexp_extract_all(strip(cell), F.lit(r"\p{L}++|\P{L}++"), 0)
    return (
        F.when(cell.rlike(_CAPITALISED_WORDS), cell)
        .when(cell.rlike(_LETTERS_AND_SPACES), F.initcap(F.trim(cell)))
        .otherwise(F.array_join(F.transform(runs, lambda run: F.initcap(run)), ""))
    )


def resolve_alias(label: Column, aliases: Mapping[str, str], default: str) -> Column:
    """Map a canonical label to its alias target, if any, and replace null with ``default``."""
    alias_cases = (
        F.when(label == alias.title(), target) for alias, target in aliases.items()
    )
    return F.coalesce(*alias_cases, label, F.lit(default))


def canonical_code(cell: Column) -> Column:
    """Trim and upper-case a code, preserving nulls."""
    return F.upper(strip(cell))


def case_variants(words: Iterable[str]) -> list[str]:
    """Return all case variants of short words. Looking these up is cheaper than lower-casing."""
    return [
        "".join(letters)
        for word in words
        for letters in product(*(sorted({letter, letter.upper()}) for letter in word))
    ]


def month_label(date_col: Column | str, default: str | None = None) -> Column:
    """Format a date as ``yyyy-MM``, or return ``default`` if null. Independent of time zone."""
    date_col = F.col(date_col) if isinstance(date_col, str) else date_col
    month = F.substring(date_col.cast("string"), 1, 7)
    return month if default is None else F.coalesce(month, F.lit(default))
