"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too much text.

All logic is expressed as per-row column expressions, so it needs neither a shuffle nor a Python UDF.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from dockcast.llm.frames import pack_passthrough_columns, let
from dockcast.llm.text import WORD_PATTERN, split_words

# Common navigation link labels and web page boilerplate phrases.
MENU_ENTRIES = (
    "about",
    "about us",
    "back",
    "back to top",
    "contact",
    "contact us",
    "home",
    "log in",
    "login",
    "menu",
    "next",
    "previous",
    "read more",
    "register",
    "search",
    "share",
    "sign in",
    "sign up",
    "sitemap",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SYMBOL = "[#*$%&|<>]"
_SENTENCE_END = "[.!?…][\"'’”»)\\]]*(?:\\s|$)|[。！？।؟]|:\\s*$"
_SPAM_PUNCTUATION = "!?#*$%&"
_MENU_SEPARATORS = ("|", "•", "·", "›", " > ", " » ", " / ")

_RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "n_punctuation_lines",
    "n_navigation_lines",
    "n_boilerplate_lines",
    "lost_share",
    "clean_text",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`clean_lines`."""

    # A line is navigation if it has at least this many menu separators per word, or contains only menu entries.
    separators_per_word: float = 0.2
    menu_entries: tuple[str, ...] = MENU_ENTRIES
    # A line of up to this many words is boilerplate if it contains a listed phrase. Longer lines count as prose.
    boilerplate_words: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # A line fails on punctuation if it has no sentence terminator, or this many runs such as "!!" or "###" per word.
    punctuation_runs_per_word: float = 0.3
    # A document is rejected if its failing lines contain more than this fraction of its characters.
    most_lost_share: float = 0.5
    # Base rules: a document is also rejected if it is too short, or if too many words are in repeated windows.
    least_words: int = 20
    repeat_window: int = 8
    most_repeat_percent: int = 30


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the cleaned text, a pass/fail flag and the underlying quality metrics to each document.

    - Document metrics: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
      earlier one), ``n_repeat_words`` (words in windows that occur more than once) and ``base_failed``.
    - Line metrics: the number removed by each rule, the ``lost_share`` of characters, and the remaining ``clean_text``.
    - ``kept``: whether the document passes the base rules and loses no more than the allowed fraction.

    Blank lines are preserved. A null text is treated as empty: all metrics are 0, and it fails the base rules. Each
    row is evaluated independently and in full, even if long or duplicated, and empty input gives empty output. Other
    columns pass through, nulls included, unless they share a name with a result column.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    # The generator stops the optimizer from duplicating these expressions in later filters and projections.
    metrics = docs.select(
        pack_passthrough_columns(docs, *_RESULT_COLUMNS),
        regexp_count(text, lit(_SYMBOL)).cast("long").alias("n_symbols"),
        inline(
            array(
                struct(
                    let(
                        split_words(text),
                        lambda words: _word_metrics(words, rules.repeat_window),
                    ).alias("of_words"),
                    let(
                        split(text, "\n"), lambda lines: _line_metrics(lines, rules)
                    ).alias("of_lines"),
                )
            )
        ),
    ).select("carried", "n_symbols", "of_words.*", "of_lines.*")
    n_words = col("n_words")
    base_failed = (n_words < rules.least_words) | (
        100 * col("n_repeat_words") > rules.most_repeat_percent * n_words
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (col("lost_share") <= rules.most_lost_share),
    }
    return metrics.withColumns(flags).select("carried.*", *_RESULT_COLUMNS)


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule a line fails (``navigation``, ``boilerplate`` or ``punctuation``), or null if it passes."""
    n_words = regexp_count(line, lit(WORD_PATTERN))

    def has_high_density(
        markers: Sequence[str], pattern: str, min_per_word: float
    ) -> Column:
        # A substring check is much cheaper than the regex, and short-circuits it for most lines.
        has_marker = reduce(or_, map(line.contains, markers))
        return has_marker & (
            regexp_count(line, lit(pattern)) >= greatest(min_per_word * n_words, lit(2))
        )

    is_menu = has_high_density(
        _MENU_SEPARATORS,
        _build_alternation(_MENU_SEPARATORS),
        rules.separators_per_word,
    )
    only_menu_entries = line.rlike(
        f"(?iU)^\\W*+(?:{_build_alternation(rules.menu_entries)}\\b\\W*+){{1,20}}+$"
    )
    is_short = line.rlike(f"^\\s*+(?:\\S++\\s*+){{0,{rules.boilerplate_words}}}+$")
    has_phrase = lower(line).rlike(
        f"\\b{_build_alternation(rules.boilerplate_phrases)}\\b"
    )
    is_spam = has_high_density(
        _SPAM_PUNCTUATION,
        f"[{_SPAM_PUNCTUATION}]{{2,}}",
        rules.punctuation_runs_per_word,
    )
    return (
        when(~line.rlike(WORD_PATTERN), lit(None))
        .when(is_menu | only_menu_entries, "navigation")
        .when(is_short & has_phrase, "boilerplate")
        .when(~line.rlike(_SENTENCE_END) | is_spam, "punctuation")
    )


def _build_alternation(phrases: tuple[str, ...]) -> str:
    longest_first = sorted(
        (re.escape(phrase.lower()) for phrase in phrases), key=len, reverse=True
    )
    return f"(?:{'|'.join(longest_first)})" if phrases else "(?!)"


def _line_metrics(lines: Column, rules: QualityRules) -> Column:
    def count_chars(entries: Column) -> Column:
        return aggregate(
            entries, lit(0).cast("long"), lambda acc, x: acc + length(x["line"])
        )

    def summarize(labeled_lines: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return (
                size(F.filter(labeled_lines, lambda x: x["fault"] == rule))
                .cast("long")
                .alias(f"n_{rule}_lines")
            )

        removed_chars = count_chars(
            F.filter(labeled_lines, lambda x: x["fault"].isNotNull())
        )
        return struct(
            let(
                F.filter(lines, lambda line: line.rlike(WORD_PATTERN)),
                _count_duplicates,
            )
            .cast("long")
            .alias("n_dup_lines"),
            *map(count_failures, ("punctuation", "navigation", "boilerplate")),
            coalesce(
                try_divide(removed_chars, count_chars(labeled_lines)), lit(0.0)
            ).alias("lost_share"),
            array_join(
                F.filter(labeled_lines, lambda x: x["fault"].isNull())["line"], "\n"
            ).alias("clean_text"),
        )

    labeled_lines = transform(
        lines,
        lambda line: struct(
            line.alias("line"), first_failed_rule(line, rules).alias("fault")
        ),
    )
    return let(labeled_lines, summarize)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _word_metrics(words: Column, window_size: int) -> Column:
    def build_window(start: Column) -> Column:
        key = concat_ws(" ", *(words[start + offset] for offset in range(window_size)))
        return struct(key.alias("key"), start.alias("at"))

    windows = transform(sequence(lit(0), size(words) - window_size), build_window)
    # Distinct hashes imply distinct windows, so most texts skip the sort. Otherwise windows are compared as strings.
    all_distinct = (size(words) <= window_size) | (
        let(_window_hashes(words, window_size), _count_duplicates) == 0
    )
    n_repeat_words = when(all_distinct, 0).otherwise(
        let(
            sort_array(windows),
            lambda sorted_windows: _count_covered_words(
                _find_duplicate_window_starts(sorted_windows), window_size
            ),
        )
    )
    return struct(
        size(words).cast("long").alias("n_words"),
        length(concat_ws("", words)).cast("long").alias("word_chars"),
        n_repeat_words.cast("long").alias("n_repeat_words"),
    )


def _window_hashes(values: Column, window_size: int, width: int = 1) -> Column:
    """Hash each sliding window by recursively doubling ``width``, the number of words that each value covers."""
    if (step := min(width, window_size - width)) == 0:
        return values

    def hash_pairs(items: Column) -> Column:
        n_pairs = size(items) - step
        left_items = F.slice(items, 1, n_pairs)
        right_items = F.slice(items, 1 + step, n_pairs)
        return zip_with(
            left_items, right_items, lambda left, right: xxhash64(left, right)
        )

    return _window_hashes(let(values, hash_pairs), window_size, width + step)


def _find_duplicate_window_starts(sorted_windows: Column) -> Column:
    def is_duplicate(x: Column, i: Column) -> Column:
        return (x["key"] == get(sorted_windows, i - 1)["key"]) | (
            x["key"] == get(sorted_windows, i + 1)["key"]
        )

    return sort_array(F.filter(sorted_windows, is_duplicate)["at"])


def _count_covered_words(starts: Column, window_size: int) -> Column:
    def add_window(acc: Column, start: Column) -> Column:
        covered = acc["covered"] + least(start - acc["last"], lit(window_size))
        return struct(covered.alias("covered"), start.alias("last"))

    return aggregate(
        starts,
        struct(lit(0).alias("covered"), lit(-window_size).alias("last")),
        add_window,
    )["covered"]
