"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too many words.

All rules are per-row column expressions, so no shuffle is needed.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tendermill.llm.rows import WORD_PATTERN, text_or_empty, unnest_row

SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*+(?!\S)|[。！？।؟]"""
PUNCTUATION_RUN_PATTERN = r"[#*$%&!?]{2,}"
MENU_SEPARATOR_PATTERN = r"[|»›·•>](?!\S)"

# Lowercase phrases found in cookie banners, legal footers and share buttons.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "todos los derechos reservados",
    "tous droits réservés",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "share this article",
    "skip to content",
    "lorem ipsum",
)
# Longer lines are treated as prose that only mentions the phrase.
_MAX_BOILERPLATE_WORDS = 50
_MAX_WORDS_PER_MENU_ITEM = 4
_MIN_WORDS_PER_PUNCTUATION_RUN = 5
_TRIGRAM_FIELDS = ("first", "second", "third")

LINE_RULES = ("navigation", "boilerplate", "punctuation")


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def _first_failed_rule(line: Column) -> Column:
    """Return the first of ``LINE_RULES`` that the line fails, or null. Blank lines always pass."""
    text, n_words = line["text"], line["words"]
    n_separators = _count_matches(text, MENU_SEPARATOR_PATTERN)
    is_menu = n_separators >= greatest(lit(2), n_words / (_MAX_WORDS_PER_MENU_ITEM + 1))
    is_boilerplate = (n_words <= _MAX_BOILERPLATE_WORDS) & lower(text).rlike(
        "|".join(BOILERPLATE_PHRASES)
    )
    is_noisy = (
        _count_matches(text, PUNCTUATION_RUN_PATTERN) * _MIN_WORDS_PER_PUNCTUATION_RUN
        > n_words
    )
    failures = (is_menu, is_boilerplate, is_noisy | ~text.rlike(SENTENCE_END_PATTERN))
    return when(
        n_words > 0,
        coalesce(*(when(failed, rule) for failed, rule in zip(failures, LINE_RULES))),
    )


def _evaluate_line_rules(text: Column) -> Column:
    def with_word_count(line: Column) -> Column:
        return struct(
            line.alias("text"), _count_matches(line, WORD_PATTERN).alias("words")
        )

    lines = transform(split(text, "\n"), with_word_count)
    return transform(
        lines, lambda line: line.withField("broken", _first_failed_rule(line))
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    count = size(words) - len(_TRIGRAM_FIELDS) + 1
    columns = [
        F.slice(words, start, count).alias(name)
        for start, name in enumerate(_TRIGRAM_FIELDS, 1)
    ]
    return when(
        count > 0, sort_array(arrays_zip(*columns, sequence(lit(1), count).alias("at")))
    )


def _count_repeated_words(trigrams: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once."""

    def trigrams_equal(left: Column, right: Column) -> Column:
        return reduce(
            and_,
            (left[name].eqNullSafe(right[name]) for name in reversed(_TRIGRAM_FIELDS)),
        )

    def is_repeated(trigram: Column, index: Column) -> Column:
        return trigrams_equal(trigram, get(trigrams, index - 1)) | trigrams_equal(
            trigram, get(trigrams, index + 1)
        )

    def add_covered_words(acc: Column, position: Column) -> Column:
        n_covered = acc["words"] + least(
            position - acc["at"], lit(len(_TRIGRAM_FIELDS))
        )
        return struct(position.alias("at"), n_covered.alias("words"))

    positions = sort_array(F.filter(trigrams, is_repeated)["at"])
    initial = struct(lit(-len(_TRIGRAM_FIELDS)).alias("at"), lit(0).alias("words"))
    return coalesce(aggregate(positions, initial, add_covered_words)["words"], lit(0))


def apply_quality_rules(
    docs: DataFrame,
    max_removed_percent: int = 40,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add ``clean_text``, quality metrics and a ``kept`` flag to each document.

    A line is removed if it is a navigation menu, contains a boilerplate phrase, has no sentence terminator, or has
    too many punctuation runs. ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines`` count the
    removed lines, and ``n_lost_words`` counts their words. ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in a repeated
    trigram) are computed on the original text. ``base_failed`` is true if the document is too short or too
    repetitive. ``kept`` is true if ``base_failed`` is false and at most ``max_removed_percent`` of the words are
    removed. A document exactly at a threshold passes.

    Null text is treated as empty: all counts are 0 and the document fails. Long texts are not truncated. Results
    depend only on the text, so duplicate rows get identical results and null ids have no effect. Other columns pass
    through unless an output column has the same name. Empty input returns no rows.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    df = docs.select(struct("*").alias("row"), text_or_empty().alias("text"))
    df = df.withColumn("words", regexp_extract_all(text, lit(WORD_PATTERN), 0))
    df = df.withColumns(
        {"windows": _sorted_trigrams(words), "lines": _evaluate_line_rules(text)}
    )

    def count_failed_lines(rule: str) -> Column:
        return size(F.filter(lines, lambda line: line["broken"] == rule))

    non_blank_lines = F.filter(lines, lambda line: line["words"] > 0)["text"]
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": _count_matches(text, SYMBOL_PATTERN),
        "n_dup_lines": size(non_blank_lines) - size(array_distinct(non_blank_lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lost_words": _array_sum(
            F.filter(lines, lambda line: line["broken"].isNotNull())["words"]
        ),
        **{f"n_{rule}_lines": count_failed_lines(rule) for rule in LINE_RULES},
    }
    # The generator blocks predicate pushdown. A pushed-down filter on ``kept`` would repeat the sort for every trigram.
    counts_struct = struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    df = df.select("row", "lines", counts_struct.alias("counts")).select(
        "*", inline_outer(array("counts"))
    )

    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return unnest_row(
        df,
        **{name: col(name) for name in counts},
        base_failed=base_failed,
        kept=~base_failed
        & (100 * col("n_lost_words") <= max_removed_percent * n_words),
        clean_text=concat_ws(
            "\n", F.filter(lines, lambda line: line["broken"].isNull())["text"]
        ),
    )
