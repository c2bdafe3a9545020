"""Tests for Viterbi deobfuscation and for toxicity scoring of held-out and obfuscated texts.

The insults and their obfuscated forms are synthetic test data.
"""

from collections.abc import Iterator

import pytest

from dockcast.llm import queries
from dockcast.llm.deobfuscation import (
    Deobfuscator,
    count_corpus_ngrams,
    count_text_ngrams,
    lattice_arcs,
)
from dockcast.llm.toxicity import fit_toxicity, toxicity_scores
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_corpus,
    sort_rows,
    odd_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support.rows import make_dataframe, collect_sorted_rows

INSULTS = ["idiot", "stupid", "loser", "trash", "fool"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "ID!OT": "idiot",
    "id*ot": "idiot",
    "s t u p i d": "stupid",
    "$tuuuup1d": "stupid",
    "l.o.s.e.r.": "loser.",
    "1053r!": "loser!",
    "7 r 4 5 h": "trash",
    "tra-sh": "trash",
    "fooooool": "fool",
}


@pytest.fixture(scope="module")
def restorer() -> Deobfuscator:
    return Deobfuscator(
        count_text_ngrams(
            " ".join([generate_text(0, 5000), *INSULTS * 20, *["a"] * 200]).encode()
        )
    )


@pytest.mark.parametrize(("disguised", "plain"), OBFUSCATED_INSULTS.items())
def test_restores_obfuscated_words(restorer, disguised, plain):
    assert restorer.restore(f"What a {disguised} there") == f"what a {plain} there"


def test_ordinary_text_is_only_lowercased(restorer):
    text = f"It's 2024, and 3.14 is $5 (or 7%)!\n日本語 {generate_text(1, 200)}"
    assert restorer.restore(text) == text.lower()


@pytest.mark.parametrize(
    "span", [*map(str.lower, OBFUSCATED_INSULTS), "|<()()l", "x1111", "é*ü"]
)
def test_viterbi_finds_minimum_cost_path(restorer, span):
    def iter_path_costs(position: int, context: int) -> Iterator[float]:
        if position == len(span):
            yield restorer.advance(context, " ")[0]
            return
        for end, emitted, channel_cost in lattice_arcs(span, position):
            model_cost, next_context = restorer.advance(context, emitted)
            yield from (
                channel_cost + model_cost + suffix_cost
                for suffix_cost in iter_path_costs(end, next_context)
            )

    assert restorer.decode(span)[1] == pytest.approx(min(iter_path_costs(0, 0)))


def test_decodes_very_long_spans_without_truncation(restorer):
    assert restorer.restore(
        f"{'a' * 20_000} {'!' * 20_000} {'x 1 ' * 2000}then 1d10t"
    ).endswith(" then idiot")


def test_ngram_counts_do_not_depend_on_partitioning():
    expected = sum(count_text_ngrams((text or "").encode()) for _, text in odd_rows())
    assert (
        count_corpus_ngrams(make_corpus(odd_rows()).repartition(3)) == expected
    ).all()


def test_model_trained_on_plain_text_detects_obfuscated_insults_at_end_of_long_texts():
    texts = [
        f"{generate_text(doc_id, 30)} {INSULTS[doc_id % 5] if doc_id < 60 else ''}"
        for doc_id in range(400)
    ]
    labels_df = make_dataframe(
        LABELS_SCHEMA, [(doc_id, int(doc_id < 60)) for doc_id in range(400)]
    )
    model = fit_toxicity(
        with_colliding_columns(make_corpus(enumerate(texts))),
        with_colliding_columns(labels_df),
    )
    toxic = [
        f"{generate_text(1000, 5000)} {obfuscated}"
        for obfuscated in [*OBFUSCATED_INSULTS, "“l0ser”"]
    ]
    clean = [
        None,
        "",
        generate_text(1000, 5000),
        "B2B at 10 a.m. in the U.S.A. Sooo good!!!",
    ]
    scores = collect_sorted_rows(
        toxicity_scores(
            with_colliding_columns(make_corpus(enumerate(toxic + clean))), model
        )
    )
    assert [score > 0.5 for _, score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )


def test_classifies_held_out_documents(spark, sample_dir):
    labeled_df = queries.toxicity(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pairs = collect_sorted_rows(labeled_df.filter("held_out"), "toxic", "predicted")
    assert pairs.count((0, 1)) <= 0.02 * len(pairs)
    assert pairs.count((1, 1)) > pairs.count((1, 0))


def test_handles_edge_case_documents_and_labels(spark, odd_dir):
    scores = collect_sorted_rows(queries.toxicity(spark, odd_dir))
    assert [row[:1] for row in scores] == sort_rows(row[:1] for row in odd_rows())
    assert {held_out for _, held_out, _, _ in scores} == {True, False}
    assert all(
        0 < score < 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scores
    )


def test_handles_empty_labels_and_empty_corpus(spark, empty_dir):
    docs_df = make_corpus([(1, "some text")])
    assert collect_sorted_rows(
        toxicity_scores(
            docs_df, fit_toxicity(docs_df, make_dataframe(LABELS_SCHEMA, []))
        )
    ) == [(1, pytest.approx(0.1))]
    assert collect_sorted_rows(queries.toxicity(spark, empty_dir)) == []
