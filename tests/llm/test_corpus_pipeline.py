"""Corpus pipeline tests. The toxic text and email address are synthetic."""

import corpus_pipeline
from crankwatch.llm.queries import read_corpus_table
from crankwatch.sources.scratch import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import sort_rows, collect_rows


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = [
        (doc_id, generate_text(60, doc_id), f"site {doc_id}") for doc_id in range(40)
    ]
    toxic = [
        (doc_id, f"{generate_text(60, doc_id)} numbskull", "forum")
        for doc_id in range(40, 55)
    ]
    shop = [
        (doc_id, f"item {generate_text(9, doc_id)}".replace("\n", " "), "shop")
        for doc_id in range(60, 66)
    ]
    shop_with_footer = [
        (doc_id, f"{text}\nAll prices in pebbles.", site) for doc_id, text, site in shop
    ]
    edge_cases = [
        (70, None, None),
        (71, generate_text(30_000, 71), "long"),
        (None, "without an id", "odd"),
    ]
    duplicates = [(80, clean[0][1].upper(), "mirror"), (81, "", "odd"), clean[1]]
    pii_row = (90, "write to a@example.com", "mail")
    redacted_row = (90, "write to [EMAIL]", "mail")
    labels = [
        (row[0], int(row in toxic)) for row in [*clean, edge_cases[1], *toxic[:10]]
    ]
    data_dir = write_corpus(
        tmp_path,
        [*clean, *toxic, *shop_with_footer, *edge_cases, *duplicates, pii_row],
        labels,
    )
    expected_by_stage = [
        [*clean, *shop_with_footer, *edge_cases, *duplicates, pii_row],
        [*clean, *shop, *edge_cases, *duplicates, pii_row],
        [*clean, *shop, *edge_cases, pii_row],
        [*clean, *shop, *edge_cases, redacted_row],
    ]

    docs_df = with_conflicting_columns(read_corpus_table(spark, data_dir))
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert collect_rows(docs_df, "doc_id", "text", "source") == sort_rows(expected)
        assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
        assert_conflicting_columns_preserved(docs_df)

    plan_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    doc_ids, texts, _ = zip(*expected_by_stage[-1])
    expected_lengths = sort_rows(zip(doc_ids, map(len, reference_token_ids(texts))))
    assert collect_rows(plan_df.groupBy("doc_id").sum("length")) == expected_lengths
    assert collect_rows(
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/cleaned")
    ) == collect_rows(plan_df)
    columns = read_corpus_table(spark, data_dir).columns
    assert collect_rows(spark.read.parquet(f"{data_dir}/cleaned")) == collect_rows(
        docs_df, *columns
    )


def test_empty_corpus_returns_empty_packing_plan(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
