"""Test line-level quality rules on handcrafted lines, and base metrics against a pure Python reference."""

import re
from collections import Counter

from pyspark.sql.functions import avg, col

from dockcast.llm import queries
from dockcast.llm.quality import clean_lines, first_failed_rule
from tests.llm.corpus import (
    make_corpus,
    sort_rows,
    odd_rows,
    generate_text,
    with_colliding_columns,
    words_in,
)
from tests.support.rows import make_dataframe, collect_sorted_rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text: str | None) -> tuple:
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeated = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_metrics_match_reference_on_edge_case_documents(spark, odd_dir):
    result_df = queries.quality_rules(spark, odd_dir)
    assert result_df.columns[:8] == ["doc_id", *BASE_METRIC_COLUMNS, "kept"]
    assert collect_sorted_rows(result_df, "doc_id", *BASE_METRIC_COLUMNS) == sort_rows(
        (doc_id, *reference_base_metrics(text)) for doc_id, text in odd_rows()
    )
    assert result_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_line_rules_flag_violations_and_accept_prose():
    failed_rule_by_line = {
        "": None,
        "A plain sentence.": None,
        'She asked, "why?"\r': None,
        "Home is where the search ends.": None,
        "Really?! It costs $5, or 20% more.": None,
        "今日は晴れです。": None,
        f"{generate_text(1, 40)} So much for the privacy policy.".replace(
            "\n", " "
        ): None,
        "Home | News | Sport | Weather.": "navigation",
        "Start > Shop > Shoes": "navigation",
        "Log in. Sign up.": "navigation",
        "All Rights Reserved.": "boilerplate",
        "This site uses cookies!": "boilerplate",
        "a heading without an end": "punctuation",
        "see example.com": "punctuation",
        "BUY!! THIS!! NOW!!": "punctuation",
        "cheap$$$ pills### here.": "punctuation",
    }
    lines_df = make_dataframe("line string", [(line,) for line in failed_rule_by_line])
    assert (
        dict(
            collect_sorted_rows(lines_df.select("line", first_failed_rule(col("line"))))
        )
        == failed_rule_by_line
    )


def test_keeps_document_only_if_at_most_half_its_text_is_removed():
    valid_line = generate_text(2, 30).replace("\n", " ")
    texts = [
        f"{valid_line}\n\n{'x' * len(valid_line)}",
        f"{'x' * (len(valid_line) + 1)}\n{valid_line}",
    ]
    cleaned_df = clean_lines(make_corpus(enumerate(texts)))
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "kept", "clean_text", "n_punctuation_lines"
    ) == [
        (0, True, f"{valid_line}\n", 1),
        (1, False, valid_line, 1),
    ]


def test_keeps_high_quality_and_rejects_low_quality_documents(spark, sample_dir):
    labeled_df = queries.quality_rules(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    retention_rates = dict(
        collect_sorted_rows(
            labeled_df.where("NOT base_failed")
            .groupBy("quality")
            .agg(avg(col("kept").cast("int")))
        )
    )
    assert retention_rates[1] > 0.99
    assert retention_rates[0] < 0.1


def test_plan_has_no_python_udfs_or_shuffles_and_computes_metrics_once(capsys):
    clean_lines(make_corpus([(1, "text")])).where("kept").explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert (
        len(re.findall(r"regexp_extract_all\(coalesce\(text#\d+, \), \[\^", plan)) == 1
    )
    assert plan.count("split(") == 1


def test_handles_colliding_columns_and_empty_input(spark, empty_dir):
    cleaned_df = clean_lines(
        with_colliding_columns(make_corpus([(1, generate_text(3, 25))]))
    )
    assert collect_sorted_rows(cleaned_df, "kept", "n_words", "carried", "`a.b`") == [
        (True, 25, "extra", "extra")
    ]
    assert collect_sorted_rows(queries.quality_rules(spark, empty_dir)) == []
