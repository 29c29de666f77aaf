from datetime import datetime

import pytest
from pyspark.sql import functions as F

from turnmeter.functions import task_ids, text, times
from turnmeter.functions.ratios import rounded_ratio, rounded_usd
from turnmeter.operators.json_objects import with_meta, with_json_object


@pytest.fixture
def check(spark):
    """Return a helper asserting that a string column function maps each dict key to its expected value."""

    def assert_mapping(column_fn, expected: dict):
        input_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("text"))
        assert (
            dict(input_df.select("text", column_fn(F.col("text"))).collect())
            == expected
        )

    return assert_mapping


def test_sole_task_id_requires_exactly_one_distinct_id(check):
    check(
        task_ids.sole_task_id,
        {
            "feature/PROJ-123-x": "PROJ-123",
            "AB-1 AB-1": "AB-1",
            "AB-1 CD-2": None,
            "main": None,
            "": None,
            None: None,
        },
    )


def test_task_ids_use_ascii_word_boundaries(check):
    check(
        task_ids.sole_task_id,
        {"éAB-1": "AB-1", "AB-1é": "AB-1", "_AB-1": None, "AB-1x": None, "ab-1": None},
    )


def test_marked_task_id_uses_first_marker_ignoring_ascii_case(check):
    check(
        task_ids.marked_task_id,
        {
            "#task proj-9": "PROJ-9",
            "Tarefa :  zz-7": "ZZ-7",
            "multitask: ab-1": "AB-1",
            "#\u00a0task\nab-1 task: cd-2": "AB-1",
            "tas\u212a: ab-1": None,
            "task AB-1": None,
        },
    )


def test_file_task_id_falls_back_to_first_word(check):
    check(
        task_ids.file_task_id,
        {
            "see AB-1": "AB-1",
            "my thing": "my",
            "\ufeff\u2003dev-1\n": "dev-1",
            "AB-1 CD-2": "AB-1",
            " \ufeff": None,
        },
    )


def test_custom_pattern_returns_capture_group_or_full_match(check):
    check(
        lambda prompt: task_ids.sole_task_id(prompt, "#([0-9]+)|gh-[0-9]+"),
        {"fix #412, #412": "412", "gh-7": "gh-7", "#1 gh-1": None},
    )


def test_rejects_invalid_pattern(spark):
    with pytest.raises(ValueError, match="not a valid regular expression"):
        task_ids.sole_task_id(F.col("prompt"), "([0-9]")


def test_folder_name_returns_last_path_segment(check):
    check(
        text.folder_name,
        {
            "/src/app": "app",
            "/src/app//": "app",
            "C:\\app": "C:\\app",
            "/": "",
            "": None,
        },
    )


def test_parse_zoned_time_converts_to_utc(check):
    check(
        times.parse_zoned_time,
        {
            "2025-07-01T10:00:00.250+05:30": datetime(2025, 7, 1, 4, 30, 0, 250_000),
            "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
            "2025-06-31T10:00:00Z": None,
            "2025-07-01T10:00:00": None,
            "2025-07-01T10:00:00Z\n": None,
        },
    )


def test_parse_utc_time_truncates_to_microseconds_and_rejects_offsets(check):
    check(
        times.parse_utc_time,
        {
            "2025-07-01T10:00:00.9999999Z": datetime(2025, 7, 1, 10, 0, 0, 999_999),
            "2025-07-01T10:00:00+00:00": None,
        },
    )


def test_parse_any_time_accepts_epoch_millis_dates_and_timestamps(check):
    midnight = datetime(2025, 6, 2)
    inputs = [
        "1748822400000",
        "2025-06-02",
        "2025-06-02T00:00:00",
        "2025-06-02T02:00:00+02:00",
    ]
    check(times.parse_any_time, {**dict.fromkeys(inputs, midnight), "today": None})


def test_rounds_half_up(spark):
    rounded_cols = [
        rounded_ratio(F.lit(3), F.lit(20_000), 4),
        rounded_ratio(F.lit(5), F.lit(2), 0),
        rounded_ratio(F.lit(1), F.lit(0), 3),
        rounded_usd(F.lit(0.00044999999999999993)),
    ]
    assert tuple(spark.range(1).select(*rounded_cols).first()) == (
        0.0002,
        3,
        None,
        0.0005,
    )


def test_parses_only_single_complete_json_object(spark):
    # The malformed inputs are synthetic.
    valid_inputs = ['{"a": 1}', " {} ", '{"a": "wrong type"}']
    invalid_inputs = [
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        '{"a": [1',
        '{}],"x":[1',
        '{}],"values":[{}',
        '{},{"end_mark":"0"}]',
        "{'a': 1}",
        '{"a": NaN}',
        "[{}]",
        "null",
        "7",
        "",
    ]
    input_df = spark.range(1).select(
        F.explode(F.lit(valid_inputs + invalid_inputs)).alias("text")
    )
    parsed_df = with_json_object(input_df, "parsed", F.col("text"), {"a": "bigint"})
    assert [
        row.text for row in parsed_df.collect() if row.parsed is not None
    ] == valid_inputs


def test_with_meta_reads_only_top_level_fields_including_escaped_keys(spark):
    meta_values = [
        '{"latency_ms": 1}',
        '{"\\u006catency_ms": 2}',
        '{"inner": {"latency_ms": 3}}',
        '{"note": "latency_ms"}',
    ]
    events_df = spark.range(1).select(F.explode(F.lit(meta_values)).alias("meta"))
    assert [
        row.latency_ms
        for row in with_meta(events_df, {"latency_ms": "bigint"}).collect()
    ] == [1, 2, None, None]
