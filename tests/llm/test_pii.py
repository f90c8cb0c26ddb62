"""PII detection and redaction tests. All addresses and numbers are synthetic or published examples."""

import random

from crankwatch.llm.pii import pii_spans, redact_pii
from crankwatch.llm.queries import personal_data_report
from crankwatch.llm.specifications import CORE_PERSONAL_DATA_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    query_duckdb,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import sort_rows, get_query_plan, collect_rows


def collect_pii_spans(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return {
        text: [(span.kind, text[span.start : span.end], span.score) for span in spans]
        for text, spans in df.select("text", pii_spans("text")).collect()
    }


def test_validates_matches_and_adjusts_scores_by_context(spark):
    expected = {
        "😀 a.b@example.com@x.org!": [("email", "a.b@example.com", 0.9)],
        "4111 1111 1111 1111": [("card", "4111 1111 1111 1111", 0.8)],
        "Visa: 4111-1111-1111-1111": [("card", "4111-1111-1111-1111", 1.0)],
        "4111111111111111 is the invoice": [("card", "4111111111111111", 0.6)],
        "card 4111 1111 1111 1112": [],
        "4111111111111111 1234": [],
        "192.0.2.255, 192.0.2.256": [("ip", "192.0.2.255", 0.75)],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.55)],
        "call +1 (202) 555-0143.": [("phone", "+1 (202) 555-0143", 1.0)],
        "+1 555-0143": [],
        "GB82 WEST 1234 5698 7654 32": [("iban", "GB82 WEST 1234 5698 7654 32", 0.9)],
        "iban DE89370400440532013000": [("iban", "DE89370400440532013000", 1.0)],
        "iban DE89370400440532013001": [],
        "078-05-1120": [],
        "SSN 078-05-1120": [("ssn", "078-05-1120", 0.75)],
        "SSN 666-05-1120": [],
        "ssn" + " " * 50 + "078-05-1120": [],
        "routing 123456780": [("routing", "123456780", 0.65)],
        "routing 123456789": [],
        "tel. (202) 555-0143": [("local_phone", "(202) 555-0143", 0.65)],
        "hotel (202) 555-0143": [],
    }
    assert collect_pii_spans(spark, expected) == expected


def test_redaction_merges_overlapping_spans_and_preserves_clean_text(spark):
    redactions = {
        "é a@b.cc, 😀 10.0.0.1\n": "é [EMAIL], 😀 [IP]\n",
        "x4111111111111111y@10.0.0.1 end": "[EMAIL] end",
        "10.0.0.1+12025550143": "[IP][PHONE]",
        "a@b.cc " * 5_000: "[EMAIL] " * 5_000,
        "😀\r\na@b.cc" * 256: "😀\r\n[EMAIL]" * 256,
    }
    texts = [*redactions, *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), (0, texts[0])]
    result_df = redact_pii(with_conflicting_columns(make_documents_df(spark, rows)))
    expected = sort_rows((doc_id, redactions.get(text, text)) for doc_id, text in rows)
    assert collect_rows(result_df, "doc_id", "text") == expected
    assert_conflicting_columns_preserved(result_df)


def test_patterns_avoid_catastrophic_backtracking(spark):
    pathological_prefixes = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 100_000,
        "+1" + " " * 300_000,
        "a@" + "b." * 50_000,
    ]
    spans_by_text = collect_pii_spans(
        spark, [f"{prefix}; a@b.cc" for prefix in pathological_prefixes]
    )
    assert [spans[-1][:2] for spans in spans_by_text.values()] == [
        ("email", "a@b.cc")
    ] * len(pathological_prefixes)


def test_core_spans_match_reference_sql(spark, sample_tables, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"0129..--+ @ab_()é",
        "255.",
        "1.1",
        "b.cc",
        "4111111111111111",
        "+1202555",
        "0" * 14,
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1_500)]
    fuzz_dir = write_corpus(
        tmp_path, enumerate([*EDGE_CASE_TEXTS, *fuzz_texts, " ".join(fuzz_texts[:400])])
    )
    for data_dir in (fuzz_dir, str(sample_tables / "sf0.01")):
        report_df = personal_data_report(spark, data_dir)
        expected = sort_rows(query_duckdb(data_dir, CORE_PERSONAL_DATA_SQL))
        assert collect_rows(report_df.drop("spans")) == expected
        assert all(
            any(row[column_index] for row in expected) for column_index in range(1, 5)
        )
    assert "Python" not in get_query_plan(
        report_df
    ) and "Exchange" not in get_query_plan(report_df)


def test_report_includes_non_core_pii_types_and_handles_empty_corpus(spark, tmp_path):
    report_df = personal_data_report(
        spark, write_corpus(tmp_path, [(1, "ssn 078-05-1120 a@b.cc")])
    )
    assert collect_rows(report_df, "n_email", "spans") == [(1, "ssn:4:15,email:16:22")]
    assert personal_data_report(spark, write_corpus(tmp_path)).collect() == []
