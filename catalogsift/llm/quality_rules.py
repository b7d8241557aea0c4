"""Rule-based quality filtering: a table of thresholds, compiled into one pass over the texts.

All checks are row-level built-in Spark expressions, so no shuffle is needed.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsift.llm.columns import WORD, let, text_or_empty, with_struct_fields

SYMBOL = "[#*$%&|<>]"
BULLET_LINE = r"^\s*[-*•‣▪]\s"
ELLIPSIS_LINE = r"(\.\.\.|…)\s*\z"
REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish, one line per language.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    al con de del el en es la las lo los no para por que se su un una y
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count, or on its ratio to the count ``per``.

    Ratios are compared by integer cross-multiplication, so boundary values pass, as does 0/0.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self) -> Column:
        """Return a boolean column that is true when a row's counts are out of bounds."""
        too_low = (
            F.lit(False) if self.at_least is None else self._excess(self.at_least) < 0
        )
        too_high = (
            F.lit(False) if self.at_most is None else self._excess(self.at_most) > 0
        )
        return too_low | too_high

    def _excess(self, bound: float) -> Column:
        ratio = Fraction(bound).limit_denominator()
        base_count = F.lit(1) if self.per is None else F.col(self.per)
        return F.col(self.count) * ratio.denominator - base_count * ratio.numerator


BASE_RULES = (
    QualityRule("length", "n_words", at_least=20),
    QualityRule("repetition", "n_repeat_words", per="n_words", at_most=0.3),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=2, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.2),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.5),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add counts for each full ``text``, the names of its ``failed_rules``, and a ``kept`` flag.

    Words are delimited by ASCII whitespace, and only lines with a word are counted. The counts are
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_stop_words``, ``n_repeat_words`` (words in an
    8-gram that repeats within the text), ``n_lines``, ``n_dup_lines`` (duplicates of an earlier
    line), ``n_bullet_lines`` and ``n_ellipsis_lines``.

    A null text is treated as empty, so all its counts are 0. Rows are evaluated independently,
    regardless of ids or duplicates. Other columns pass through unless their names collide with an
    added column. Empty input produces no rows. Texts are never truncated, so each must fit in the
    memory of a single task.
    """
    counts = let(text_or_empty(), lambda text: _compute_text_counts(text, stop_words))
    failures = [F.when(rule.is_broken(), rule.name) for rule in rules]
    return (
        with_struct_fields(documents, counts)
        .withColumn(
            "failed_rules", F.array_compact(F.array(*failures).cast("array<string>"))
        )
        .withColumn("kept", F.size("failed_rules") == 0)
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their original columns unchanged."""
    wrapped = documents.select("text", F.struct("*").alias("document"))
    return (
        evaluate_quality(wrapped, rules, stop_words).filter("kept").select("document.*")
    )


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, SYMBOL, "")),
            "n_stop_words": F.size(
                F.filter(words, lambda w: F.lower(w).isin(sorted(stop_words)))
            ),
            "n_repeat_words": let(_sliding_windows(words), _count_repeated_words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE))
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def _sliding_windows(words: Column) -> Column:
    def build_window(start: Column) -> Column:
        # Inside a lambda, slice() would copy the whole array for every window.
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    last_start = F.size(words) - REPEAT_WINDOW
    return F.when(
        last_start >= 0, F.transform(F.sequence(F.lit(0), last_start), build_window)
    ).otherwise(F.array())


def _count_repeated_words(windows: Column) -> Column:
    indexed = F.transform(
        windows, lambda text, i: F.struct(text.alias("text"), i.alias("start"))
    )
    starts = let(F.sort_array(indexed), _repeated_window_starts)
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(has_repeats, let(starts, _count_covered_words)).otherwise(0)


def _repeated_window_starts(ordered: Column) -> Column:
    def is_repeated(window: Column, i: Column) -> Column:
        return window["text"].isin(
            F.get(ordered, i - 1)["text"], F.get(ordered, i + 1)["text"]
        )

    return F.sort_array(F.filter(ordered, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, i: Column) -> Column:
        return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_newly_covered), F.lit(0), lambda acc, n: acc + n
    )
