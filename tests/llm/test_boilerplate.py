import pytest
from pyspark.sql import functions as F

from crankwatch.llm.boilerplate import drop_boilerplate_lines
from crankwatch.llm.queries import boilerplate_free_documents
from crankwatch.llm.specifications import BOILERPLATE_FREE_DOCUMENTS_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    query_duckdb,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import sort_rows, get_query_plan, collect_rows


def run_boilerplate_removal(spark, rows, **settings):
    pages_df = make_documents_df(spark, rows)
    result_df = drop_boilerplate_lines(pages_df, "source", count_as="lost", **settings)
    return collect_rows(result_df, "doc_id", "text", "lost")


def test_detects_boilerplate_per_site(spark):
    rows = [
        (1, "menu\nfirst\n\n  menu \r", "a"),
        (2, "second\nmenu", "a"),
        (3, "menu", "a"),
        (4, "echo\necho\necho\n\n", "a"),
        (5, "menu\nthird", "b"),
        (6, "fourth", "b"),
    ]
    assert run_boilerplate_removal(spark, rows, max_share=0.5, min_pages=1) == [
        (1, "first\n", 2),
        (2, "second", 1),
        (3, "", 1),
        (4, "echo\necho\necho\n\n", 0),
        (5, "menu\nthird", 0),
        (6, "fourth", 0),
    ]


def test_skips_sites_below_min_pages(spark):
    rows = [(doc_id, "same", "small") for doc_id in range(4)]
    assert run_boilerplate_removal(spark, rows) == [
        (doc_id, "same", 0) for doc_id in range(4)
    ]


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [
        (1, "x\ny", None),
        (1, "x\ny", None),
        (None, "z\nx", None),
        (2, None, None),
        (3, "", "a"),
    ]
    assert run_boilerplate_removal(spark, rows, max_share=0.6, min_pages=1) == [
        (None, "z", 1),
        (1, "y", 1),
        (1, "y", 1),
        (2, None, 0),
        (3, "", 0),
    ]


def test_groups_by_url_host_and_preserves_conflicting_columns(spark):
    pages_df = make_documents_df(
        spark, [(i, f"footer\npage {i}", f"http://a.test/{i}") for i in range(5)]
    )
    result_df = drop_boilerplate_lines(
        with_conflicting_columns(pages_df), F.parse_url("source", F.lit("HOST"))
    )
    assert collect_rows(result_df, "text") == [(f"page {i}",) for i in range(5)]
    assert_conflicting_columns_preserved(result_df)
    assert "Python" not in get_query_plan(result_df)


@pytest.mark.usefixtures("as_if_huge")
def test_edge_case_long_and_empty_inputs_match_reference_sql(spark, tmp_path):
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    texts = [*EDGE_CASE_TEXTS * 5, *(f"own {i}\n{long_text}" for i in range(5))]
    for rows in (list(enumerate(texts)), []):
        data_dir = write_corpus(tmp_path, rows)
        expected = sort_rows(query_duckdb(data_dir, BOILERPLATE_FREE_DOCUMENTS_SQL))
        assert collect_rows(boilerplate_free_documents(spark, data_dir)) == expected


def test_sample_corpus_matches_reference_sql(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.01")
    expected = sort_rows(query_duckdb(data_dir, BOILERPLATE_FREE_DOCUMENTS_SQL))
    assert collect_rows(boilerplate_free_documents(spark, data_dir)) == expected
    assert any(row[-1] for row in expected)
