"""Test the suffix automaton against brute force, and license detection on full, edited and partial license texts."""

import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from dockcast.llm import queries
from dockcast.llm.license_templates import (
    APACHE_NOTICE,
    BSD_GRANT,
    BSD_THIRD_CLAUSE,
    MIT_GRANT,
    NOTICES,
)
from dockcast.llm.licenses import scan_licenses
from dockcast.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    ascii_lower,
    make_corpus,
    sort_rows,
    odd_rows,
    generate_text,
    with_colliding_columns,
    write_tables,
)
from tests.support.rows import collect_sorted_rows

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=2, max_size=12), min_size=1, max_size=4),
    st.text("abcd", max_size=20),
)
def test_suffix_automaton_matches_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences, least_length=3)
    assert [length for _, length in automaton.matching_statistics(text)] == [
        max(
            length
            for length in range(stop + 1)
            if any(text[stop - length : stop] in sequence for sequence in sequences)
        )
        for stop in range(1, len(text) + 1)
    ]
    expected = []
    for sequence_index, sequence in enumerate(sequences):
        for start, offset in product(range(len(text)), range(len(sequence))):
            length = [*map(str.__eq__, text[start:], sequence[offset:]), False].index(
                False
            )
            if length >= min(3, len(sequence)) and not (
                start and offset and text[start - 1] == sequence[offset - 1]
            ):
                expected.append((sequence_index, start, offset, length))
    assert sorted(automaton.matches(text)) == expected


def test_distinguishes_each_notice_from_similar_licenses():
    texts = [
        f"{generate_text(1, 30)}\n{notice.text}\n{generate_text(2, 30)}"
        for notice in NOTICES
    ]
    scanned_df = scan_licenses(make_corpus(enumerate(texts)))
    actual = collect_sorted_rows(
        scanned_df, "doc_id", "notices.label", "notices.start", "notices.coverage"
    )
    assert actual == [
        (doc_id, [notice.label], [30], [1.0]) for doc_id, notice in enumerate(NOTICES)
    ]


def test_matches_are_chained_across_edits_but_only_in_order():
    grant_words = MIT_GRANT.split()
    labels_by_text = {
        f"{BSD_GRANT} 3. {BSD_THIRD_CLAUSE.replace('the copyright holder', 'Made-Up Ltd')}": [
            "bsd-3-clause"
        ],
        "\n// ".join(
            MIT_GRANT.upper().replace("MERGE", "MIX AND MATCH").splitlines()
        ): ["mit"],
        f"{MIT_GRANT} {APACHE_NOTICE} {MIT_GRANT}": ["mit", "apache-2.0", "mit"],
        " ".join(grant_words[:25]): [],
        " ".join(grant_words[50:] + grant_words[25:50] + grant_words[:25]): [],
        " ".join([*grant_words[:37], generate_text(3, 100), *grant_words[37:]]): [],
    }
    actual = collect_sorted_rows(
        scan_licenses(make_corpus(enumerate(labels_by_text))), "doc_id", "notices.label"
    )
    assert actual == list(enumerate(labels_by_text.values()))


def test_detects_license_phrases_in_edge_case_documents(spark, tmp_path):
    texts = [
        "CC-BY cc_by CC BY",
        "mit\nLICENSE apache license",
        "émit license, mit licenses, cc\xa0by",
    ]
    texts += [
        "the mit",
        "license",
        f"{generate_text(4, 20_000)} GNU General Public License",
    ]
    rows = [*odd_rows(), *enumerate(texts, 1000)]
    expected = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        ngrams = [
            (start, " ".join(words[start : start + size]))
            for start in range(len(words))
            for size in (2, 4)
        ]
        labels_by_start = {
            start: LICENSE_PHRASES[ngram]
            for start, ngram in ngrams
            if ngram in LICENSE_PHRASES
        }
        start_bounds = min(labels_by_start, default=None), max(
            labels_by_start, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_start),
                *start_bounds,
                ",".join(sorted(set(labels_by_start.values()))),
            )
        )

    actual = collect_sorted_rows(
        queries.license_scan(spark, write_tables(tmp_path, rows))
    )
    assert [row[:6] for row in actual] == sort_rows(expected)
    assert all(
        labels == base_labels and 0 <= score < 1 and (score > 0) == bool(base_labels)
        for *_, base_labels, labels, score in actual
    )


def test_handles_colliding_columns_and_empty_input(spark, empty_dir):
    scanned_df = scan_licenses(
        with_colliding_columns(make_corpus([(1, "Under CC BY-NC 4.0.")])),
        keep=["score", "a.b"],
    )
    assert collect_sorted_rows(scanned_df, "labels", "`a.b`") == [
        (["cc-by", "cc-by-nc-4.0"], "extra")
    ]
    assert collect_sorted_rows(queries.license_scan(spark, empty_dir)) == []
