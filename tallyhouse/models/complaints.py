"""Extract complaint themes from negative customer feedback, by category.

Each clause of a comment is assigned to the themes whose word stems it matches. Unmatched comments
fall back to ``other``, which surfaces new complaint types and ensures that every negative comment
is counted. Negative and non-negative responses are compared only to rank each theme's top terms.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Mapping

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import exact_sum
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import balanced_join, measure_skew
from tallyhouse.operators.ranking import top_rows
from tallyhouse.runtime import materialize, materialize_all, repartition_to_cores
from tallyhouse.sources.schemas import SEQUENCE

# Word-prefix regexes for each theme, in lowercase and without accents.
THEME_STEMS = {
    "price": r"preci|car[oa]s?\b|carisim|barat|cobr|cuesta|cost|factur|vale|descuent|pag[aoeu]",
    "service": r"soporte|asesor|reclam|garantia|reembols|devoluc|contest|respond|atenci|queja",
    "quality": (
        r"calidad|defect|danad|rot[oa]|rajad|rayad|fall[ao]|falt[ao]|apag|encend|enciend|funcion"
        r"|bateri|pantall|carcasa|(?:re)?calient|mancha|golp|pieza"
    ),
    "delivery": (
        r"entreg|envi[oa]|paquete|repart|mensajer|transport|lleg|tard|demor|retras|lent|extravi"
        r"|perdid|rastre|guia"
    ),
}
OTHER_THEME = "other"

MIN_WORD_LENGTH = 4
TOP_TERMS = 5

_ACCENTED, _PLAIN = "áéíóúüñ", "aeiouun"
_CLAUSE_DELIMITER = r"[.,;:!?()\r\n]+"


def load_stems(theme_stems: DataFrame) -> dict[str, str]:
    """Collect the analysts' fixed-size ``theme``/``stem`` table and build a regex per theme."""
    stems = defaultdict(set)
    for theme, stem in theme_stems.select("theme", "stem").collect():
        stems[theme].add(re.escape(_normalize_word(stem)))
    return {theme: "|".join(sorted(patterns)) for theme, patterns in stems.items()}


def complaint_themes(
    responses: DataFrame, truth: DataFrame, stems: Mapping[str, str] = THEME_STEMS
) -> DataFrame:
    """Return the negative response count, mean NPS and top terms per category and theme.

    ``responses`` must be first responses without imputed scores. ``share_pct`` is relative to all
    negative responses with a comment in the category; a comment can match multiple themes.
    """
    comments = materialize(
        responses.filter("nps IS NOT NULL AND comment_text IS NOT NULL").select(
            SEQUENCE, "transaction_id", "nps", "comment_text"
        )
    )
    count_exprs = [
        F.expr("count_if(nps < 0) AS bad"),
        F.expr("count_if(nps >= 0) AS good"),
    ]
    negative_comments, comment_counts = materialize_all(
        _aggregate_negative_comments(comments, truth),
        comments.groupBy("comment_text").agg(*count_exprs),
    )
    comment_themes = materialize(
        _explode_themes(repartition_to_cores(negative_comments, "comment_text"), stems)
    )

    group_keys = ["category", "theme"]
    theme_stats = comment_themes.groupBy(*group_keys).agg(
        *alias_columns(
            responses=F.sum("writers"), nps=exact_sum("nps_sum") / F.sum("writers")
        )
    )
    term_counts = (
        comment_themes.withColumn("word", F.explode("words"))
        .groupBy(*group_keys, "word")
        .sum("writers")
    )
    # Spark's size estimates ignore the per-word explode, so hint a merge join to avoid a broadcast.
    scored_terms = term_counts.join(
        _score_term_negativity(
            repartition_to_cores(comment_counts, "comment_text")
        ).hint("merge"),
        "word",
    )
    relevance_order = [F.desc(F.col("sum(writers)") * F.col("leaning")), "word"]
    top_terms = (
        top_rows(scored_terms, relevance_order, TOP_TERMS, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.expr(
                "listagg(word, ', ') WITHIN GROUP (ORDER BY sort_order) AS top_terms"
            )
        )
    )
    category_totals = negative_comments.groupBy("category").agg(
        F.sum("writers").alias("size")
    )
    return (
        theme_stats.join(top_terms, group_keys, "left")
        .join(category_totals, "category")
        .selectExpr(
            *group_keys,
            "responses",
            "100 * responses / size AS share_pct",
            "nps",
            "top_terms",
        )
    )


def _aggregate_negative_comments(comments: DataFrame, truth: DataFrame) -> DataFrame:
    """Count negative responses and sum their NPS by category and comment text."""
    negative_comments = comments.filter("nps < 0")
    categories = truth.select("transaction_id", "category").dropna().distinct()
    skew = measure_skew(negative_comments, "transaction_id", SEQUENCE)
    return (
        balanced_join(
            negative_comments, categories, "transaction_id", left_crowding=skew
        )
        .groupBy("category", "comment_text")
        .agg(*alias_columns(writers=F.count("*"), nps_sum=exact_sum("nps")))
    )


def _explode_themes(comments: DataFrame, stems: Mapping[str, str]) -> DataFrame:
    """Explode each comment into one row per ``theme``, with the ``words`` of matching clauses."""

    def build_theme_struct(theme: str, clauses: Column) -> Column:
        return F.struct(F.lit(theme).alias("theme"), clauses.alias("about"))

    def filter_clauses(pattern: str) -> Column:
        return F.filter("clauses", lambda clause: clause.rlike(rf"\b(?:{pattern})"))

    candidate_themes = F.array(
        *(
            build_theme_struct(theme, filter_clauses(pattern))
            for theme, pattern in stems.items()
        ),
        build_theme_struct(OTHER_THEME, F.col("clauses")),
    )
    matched_themes = F.filter(
        candidate_themes, lambda candidate: F.size(candidate["about"]) > 0
    )
    return (
        comments.withColumn(
            "clauses",
            F.array_distinct(F.split(_normalize_comment(), _CLAUSE_DELIMITER)),
        )
        .withColumn("raised", matched_themes)
        # The last theme is a catch-all, so keep it only when no other theme matches.
        .selectExpr("*", "inline(slice(raised, 1, greatest(size(raised) - 1, 1)))")
        .withColumn("words", _extract_distinct_words(F.concat_ws(" ", "about")))
        .drop("comment_text", "clauses", "raised", "about")
    )


def _score_term_negativity(comment_counts: DataFrame) -> DataFrame:
    """Score each non-stop word; ``leaning`` is 1 if it appears only in negative responses."""
    negative_total, other_total = comment_counts.selectExpr(
        "greatest(sum(bad), 1)", "greatest(sum(good), 1)"
    ).first()
    negative_share = F.sum("bad") / negative_total
    other_share = F.sum("good") / other_total
    stop_words = map(_normalize_word, StopWordsRemover.loadDefaultStopWords("spanish"))
    return (
        comment_counts.withColumn(
            "word", F.explode(_extract_distinct_words(_normalize_comment()))
        )
        .filter(f"word NOT IN {tuple(stop_words)}")
        .groupBy("word")
        .agg((negative_share / (negative_share + other_share)).alias("leaning"))
    )


def _extract_distinct_words(normalized_text: Column) -> Column:
    pattern = F.lit(rf"\p{{L}}{{{MIN_WORD_LENGTH},}}")
    return F.array_distinct(F.regexp_extract_all(normalized_text, pattern, 0))


def _normalize_comment() -> Column:
    return F.translate(
        F.regexp_replace(F.lower("comment_text"), r"\p{M}", ""), _ACCENTED, _PLAIN
    )


def _normalize_word(word: str) -> str:
    return unicodedata.normalize("NFC", word.lower()).translate(
        str.maketrans(_ACCENTED, _PLAIN)
    )
