"""Rule-based quality filtering: a table of thresholds, compiled into one projection.

Every metric is a built-in expression over the full text of one row, so scoring a corpus is a
single scan. No text is shuffled or leaves the JVM.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.llm.corpus import WORD_PATTERN, text_or_empty, split_words
from ridemart.llm.expressions import let

SYMBOL_PATTERN = r"[#*$%&|<>]"

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from have",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec",
}


@dataclass(frozen=True)
class Threshold:
    """A quality rule that passes if ``count / per`` lies within the inclusive bounds.

    ``count`` and ``per`` name columns of :func:`quality_report`. Without ``per`` the bounds apply
    to the count itself. The rule passes if the ratio is undefined.
    """

    rule: str
    count: str
    per: str | None = None
    minimum: float | None = None
    maximum: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Return whether the ``counts`` struct violates this rule."""
        value = counts[self.count]
        if self.per is not None:
            value = F.try_divide(value, counts[self.per])
        return F.coalesce((value < self.minimum) | (value > self.maximum), F.lit(False))


THRESHOLDS = (
    Threshold("too_few_words", "n_words", minimum=50),
    Threshold("repeated_phrases", "n_repeat_words", per="n_words", maximum=0.5),
    Threshold("word_length", "word_chars", per="n_words", minimum=3, maximum=12),
    Threshold("symbols", "n_symbols", per="n_words", maximum=0.1),
    Threshold("stop_words", "n_stop_words", per="n_words", minimum=0.04),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", maximum=0.4),
    Threshold("short_lines", "n_words", per="n_lines", minimum=3),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", maximum=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", per="n_lines", maximum=0.3),
)


def quality_report(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the counts below, ``failed_rules`` and a ``kept`` flag for each row.

    - ``n_words``, ``word_chars``: words delimited by ASCII whitespace, and their total code points;
    - ``n_symbols``: characters matching ``SYMBOL_PATTERN``;
    - ``n_stop_words``: words in any ``stop_words`` list, including title and upper case. Null, so
      its rule passes, if ``lang`` names a language with no list; still counted without a ``lang``;
    - ``n_repeat_words``: words covered by repeated trigrams, including the first occurrence;
    - ``n_lines``: non-blank lines, of which ``n_dup_lines`` duplicate an earlier line,
      ``n_bullet_lines`` start with a bullet and ``n_ellipsis_lines`` end in an ellipsis.

    Rows are evaluated independently, including duplicates and rows with a null id. Null or empty
    text has no words. Other columns are ignored regardless of their names, and empty input returns
    no rows.
    """
    evaluated = _evaluate_rules(docs, F.col("doc_id"), thresholds, stop_words)
    return evaluated.select(
        F.col("subject").alias("doc_id"), "counts.*", "failed_rules", "kept"
    )


def drop_low_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows kept by :func:`quality_report`, with all columns unchanged."""
    return (
        _evaluate_rules(docs, F.struct("*"), thresholds, stop_words)
        .filter("kept")
        .select("subject.*")
    )


def _evaluate_rules(
    docs: DataFrame,
    passthrough: Column,
    thresholds: Sequence[Threshold],
    stop_words: Mapping[str, str],
) -> DataFrame:
    text = text_or_empty()
    language = (F.col("lang") if "lang" in docs.columns else F.lit(None)).cast("string")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed_doc = F.struct(
        text.alias("text"), split_words(text).alias("words"), lines.alias("lines")
    )
    counts = let(parsed_doc, lambda doc: _quality_counts(doc, language, stop_words))

    # The generator blocks predicate pushdown, so counts are computed once instead of once per rule.
    metrics = docs.select(
        passthrough.alias("subject"), F.explode(F.array(counts)).alias("counts")
    )
    violations = (
        F.when(threshold.is_broken(F.col("counts")), threshold.rule)
        for threshold in thresholds
    )
    failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
    return metrics.withColumns(
        {"failed_rules": failed_rules, "kept": F.size(failed_rules) == 0}
    )


def _quality_counts(
    parsed_doc: Column, language: Column, stop_words: Mapping[str, str]
) -> Column:
    text = parsed_doc["text"]
    tokens = parsed_doc["words"]
    lines = parsed_doc["lines"]
    all_stop_words = sorted(
        {word for wordlist in stop_words.values() for word in wordlist.split()}
    )
    case_variants = [
        form for word in all_stop_words for form in (word, word.title(), word.upper())
    ]
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_stop_words": F.when(
            language.isNull() | language.isin(list(stop_words)),
            F.size(F.filter(tokens, lambda word: word.isin(case_variants))),
        ),
        "n_repeat_words": _words_in_repeated_windows(tokens),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]"))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _ends_in_ellipsis(line: Column) -> Column:
    return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")


def _words_in_repeated_windows(tokens: Column) -> Column:
    """Count words covered by repeated trigrams in O(n log n), sorting to make duplicates adjacent."""

    def build_trigram(start: Column) -> Column:
        phrase = F.concat_ws(" ", tokens[start], tokens[start + 1], tokens[start + 2])
        return F.struct(phrase.alias("phrase"), start.alias("at"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_repeated(trigram: Column, index: Column) -> Column:
            before = F.get(sorted_trigrams, index - 1)
            after = F.get(sorted_trigrams, index + 1)
            return (trigram["phrase"] == before["phrase"]) | (
                trigram["phrase"] == after["phrase"]
            )

        starts = F.filter(sorted_trigrams, is_repeated)["at"]
        positions = F.flatten(
            F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
        )
        return F.size(F.array_distinct(positions))

    trigrams = F.transform(F.sequence(F.lit(0), F.size(tokens) - 3), build_trigram)
    return F.when(
        F.size(tokens) >= 3, let(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)
