"""Test the pipeline stages individually on edge-case input and end to end on handcrafted cases."""

import pytest

import corpus_pipeline
from dockcast.llm.queries import read_table
from dockcast.sources.scratch import materialize
from tests.llm.corpus import (
    reference_token_ids,
    generate_text,
    with_colliding_columns,
    write_tables,
)
from tests.support.rows import collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 60) for doc_id in range(30)}
    long_text = generate_text(50, 3000)
    passage = generate_text(51, 55)
    injected_texts = {
        30: "BUY!! NOW!! " * 30,
        31: f"Home | News | Contact\n{generate_text(52, 60)}",
        32: long_text,
        33: f"{long_text} Again.",
        34: f"{generate_text(53, 30)} {passage}",
        35: passage,
    }
    data_dir = write_tables(tmp_path, (texts | injected_texts).items())
    df, stage_outputs = read_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(df := materialize(stage(spark, df, data_dir)))
    cleaned, near_deduped, substring_deduped = (
        dict(collect_sorted_rows(output_df, "doc_id", "text"))
        for output_df in stage_outputs[:3]
    )

    assert cleaned == texts | {
        doc_id: injected_texts[doc_id] for doc_id in range(32, 36)
    } | {31: generate_text(52, 60)}
    assert near_deduped == {
        doc_id: text for doc_id, text in cleaned.items() if doc_id != 33
    }
    assert substring_deduped == texts | {
        31: generate_text(52, 60),
        32: long_text,
        34: generate_text(53, 30),
    }
    mixed_rows = collect_sorted_rows(stage_outputs[3], "doc_id", "text", "n_chars")
    assert len(set(mixed_rows)) < len(mixed_rows)
    assert all(
        (text, n_chars) == (substring_deduped[doc_id], len(text))
        for doc_id, text, n_chars in mixed_rows
    )
    assert sum(length for (length,) in collect_sorted_rows(df, "length")) == sum(
        len(reference_token_ids(text)) + 1 for _, text, _ in mixed_rows
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_colliding_columns(
    spark, odd_dir, name, stage
):
    docs_df = read_table(spark, odd_dir, "documents")
    result_df = stage(spark, with_colliding_columns(docs_df), odd_dir)
    assert len(collect_sorted_rows(result_df)) > 20
    assert (result_df.dtypes == docs_df.dtypes) == (
        name != corpus_pipeline.STAGES[-1][0]
    )


def test_handles_empty_input(spark, empty_dir):
    assert collect_sorted_rows(corpus_pipeline.run(spark, empty_dir)) == []
