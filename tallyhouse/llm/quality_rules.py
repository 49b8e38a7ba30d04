"""Rules that spot junk text, and verdicts on the hosts that publish mostly junk.

Rules miss some junk, but a host whose documents mostly fail them is not worth keeping at all.
Failures are counted per host, each rate is shrunk towards a beta prior fitted to all hosts, and the
verdicts are joined back to the documents. All of it is native SQL, and no word leaves its row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import shrinkage
from tallyhouse.llm.rows import let, join_lookup, pack, unpack
from tallyhouse.llm.words import NON_SPACE, words
from tallyhouse.operators.frames import alias_columns
from tallyhouse.runtime import materialize

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """What a document and its host may have without failing."""

    min_words: int = 10
    max_repeat_pct: int = 20
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (3, 12)
    max_host_failure_rate: float = 0.5


DEFAULT_THRESHOLDS = QualityThresholds()


def apply_rules(
    docs: DataFrame, limits: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the measures of each text, and whether it fails.

    * ``n_words``, and ``word_chars``: the code points in them
    * ``n_symbols``: characters typical of markup and spam
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words in any five-word window that the text has more than once
    * ``base_failed``: too few words, or too many of them repeated
    * ``rule_failed``: that, or too many symbols or repeated lines, or words of odd mean length

    A null text measures 0 throughout and fails, like an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACE))
    measured = pack(
        docs,
        of_words=let(words(text), _word_measures),
        of_lines=let(lines, _line_measures),
        n_symbols=F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
    ).select("row", "of_words.*", "of_lines.*", "n_symbols")

    n_words = F.col("n_words")
    shortest, longest = limits.mean_word_length
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_pct * n_words
    )
    rule_failed = (
        base_failed
        | (F.col("n_symbols") > limits.max_symbols_per_word * n_words)
        | (F.col("n_dup_lines") > limits.max_dup_line_share * F.col("n_lines"))
        | ~F.col("word_chars").between(shortest * n_words, longest * n_words)
    )
    failures = {"base_failed": base_failed, "rule_failed": rule_failed}
    return unpack(measured.withColumns(failures), [*MEASURES, *failures])


def host_verdicts(
    ruled: DataFrame, limits: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Per ``host`` of a table with ``rule_failed``: its counts, shrunk rate and verdict."""
    hosts = materialize(
        ruled.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("trials"), F.count_if("rule_failed").alias("failures"))
    )
    strength = shrinkage.fit_prior_strength(hosts)
    rate = shrinkage.posterior_mean(shrinkage.overall_rate(hosts, strength), strength)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > limits.max_host_failure_rate}
    )


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """One verdict per input row; of the input's columns only ``doc_id`` is returned.

    A row has its ``host``, the columns of ``apply_rules``, its ``host_failure_rate`` and
    ``host_blocked``, and ``kept``: it fails no rule and its host is not blocked. A document with a
    null host is judged on its own. Ids play no part, and a repeated row counts each time.
    """
    hosted = docs.select("doc_id", host, "text").toDF("doc_id", "host", "text")
    ruled = materialize(apply_rules(hosted, limits).drop("text"))
    verdicts = host_verdicts(ruled, limits).drop("trials", "failures")
    blocked = F.coalesce("host_blocked", F.lit(False))
    return join_lookup(
        ruled, verdicts, "host", F.struct("doc_id", *MEASURES)
    ).withColumns({"host_blocked": blocked, "kept": ~F.col("rule_failed") & ~blocked})


def _line_measures(lines: Column) -> Column:
    duplicates = F.size(lines) - F.size(F.array_distinct(lines))
    return F.struct(
        *alias_columns(n_lines=F.size(lines), n_dup_lines=duplicates.cast("long"))
    )


def _word_measures(found: Column) -> Column:
    count = F.size(found)
    windows = F.transform(
        F.sequence(F.lit(1), count - REPEAT_WINDOW + 1),
        lambda start: F.concat_ws(" ", F.slice(found, start, REPEAT_WINDOW)),
    )
    repeated = F.when(
        count > REPEAT_WINDOW, let(windows, _count_repeated_words)
    ).otherwise(0)
    return F.struct(
        *alias_columns(
            n_words=count.cast("long"),
            word_chars=F.length(F.concat_ws("", found)).cast("long"),
            n_repeat_words=repeated.cast("long"),
        )
    )


def _count_repeated_words(windows: Column) -> Column:
    """The words that repeated windows cover. Sorting puts equal windows side by side."""

    def starts_of_repeats(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            before = F.get(ordered, i - 1)
            after = F.get(ordered, i + 1)
            return (entry.words == before.words) | (entry.words == after.words)

        return F.sort_array(F.filter(ordered, has_twin).start)

    def covered(starts: Column) -> Column:
        added = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, more: total + more)

    numbered = F.transform(
        windows, lambda run, i: F.struct(run.alias("words"), i.alias("start"))
    )
    all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_differ, 0).otherwise(
        let(let(F.sort_array(numbered), starts_of_repeats), covered)
    )
