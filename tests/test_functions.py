from datetime import date

from pyspark.sql import functions as F

from crankwatch.facts.readings import readings, with_metrics
from crankwatch.functions.identifiers import (
    extract_device_id,
    extract_message_kind,
    id_time,
)
from crankwatch.functions.numbers import finite_number, integer
from crankwatch.functions.times import floor_to, hours_between, utc_day
from crankwatch.sources.inputs import read_table
from tests.support import START, message, collect_rows

LONG_MAX = 2**63 - 1


def evaluate(spark, values, data_type, *expressions):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    rows = df.select("x", *expressions).collect()
    return {row[0]: row[1] if len(expressions) == 1 else row[1:] for row in rows}


def test_integer_parses_only_ascii_digits_with_optional_sign(spark):
    expected = {"7": 7, " +7 ": 7, "-007": -7, str(LONG_MAX): LONG_MAX}
    expected |= dict.fromkeys(
        [None, "", " ", "+", "1.0", "1e3", "7 7", "\t7", "7\n", "٧", "7L"]
    )
    expected[str(LONG_MAX + 1)] = None
    assert evaluate(spark, expected, "string", integer(F.col("x"))) == expected


def test_finite_number_parses_only_decimals_in_double_range(spark):
    expected = {"47.50": 47.5, " -.5 ": -0.5, "5.": 5.0, "+1E2": 100.0, "1e-999": 0.0}
    expected |= dict.fromkeys(
        [None, "", ".", "e5", "1e", "NaN", "Infinity", "1e999", "47,25"]
    )
    expected |= dict.fromkeys(["1d", "1f", "0x1p3", "1\n", "1 2"])
    assert evaluate(spark, expected, "string", finite_number(F.col("x"))) == expected


def test_message_id_is_parsed_only_if_well_formed(spark):
    expected = {
        "yard-7-15-status": ("yard-7", 15, "status"),
        "s\njö-007-r": ("s\njö", 7, "r"),
    }
    malformed = [
        "x",
        "-1-a",
        "d-1-A",
        "d--a",
        "d-1-a\n",
        "d-1-a2",
        f"d-{LONG_MAX + 1}-a",
        None,
    ]
    expected |= dict.fromkeys(malformed, (None, None, None))
    id_parts = extract_device_id("x"), id_time("x"), extract_message_kind("x")
    assert evaluate(spark, expected, "string", *id_parts) == expected


def test_pre_epoch_timestamps_are_floored(spark):
    expected = {
        -1: (date(1969, 12, 31), -1000),
        0: (date(1970, 1, 1), 0),
        None: (None, None),
    }
    assert (
        evaluate(spark, expected, "long", utc_day("x"), floor_to("x", 1000)) == expected
    )


def test_hours_between_is_exact_and_cannot_overflow(spark):
    intervals = [
        (START, START + 30_000),
        (-LONG_MAX, LONG_MAX),
        (LONG_MAX - 1, LONG_MAX),
    ]
    actual = (
        spark.createDataFrame(intervals, "a long, b long")
        .select(hours_between("a", "b"))
        .collect()
    )
    assert [row[0] for row in actual] == [
        float(end - begin) / 3_600_000 for begin, end in intervals
    ]


def test_duplicate_metrics_use_first_entry_for_any_array_length(spark, inputs):
    for length in range(12):
        padding = [(f"other{index}", "junk") for index in range(length)]
        row = message(
            f"m{length}", *padding, ("a", 1), ("b", "junk"), ("a", 2), ("b", 3)
        )
        inputs.add("messenger", row)
    messages_df = read_table(spark, inputs.path, "messenger")
    assert collect_rows(readings(messages_df), "metric", "value") == [("a", 1.0)] * 12
    pivoted_df = with_metrics(messages_df, ["a", "b", "c"])
    assert collect_rows(pivoted_df, "a", "b", "c") == [(1.0, None, None)] * 12
