"""Tests for gold-layer coverage, documents and data tests, using hand-computed expected results."""

from datetime import date, datetime, timezone

from pumplake.plans import gold, refresh
from tests.building import make_df, collect_rows

SILVER_SCHEMA = "pozo string, numero_equipo long, ts timestamp, b double, `a.1` double"
DOCUMENTS_SCHEMA = (
    "id string, content string, pozo string, numero_equipo long, fecha date"
)


def test_valid_ratio_is_rounded_before_threshold_check(spark):
    rows = [
        (
            "7",
            None,
            minute,
            1.0 if minute < 1799 else None,
            1.0 if minute < 1798 else None,
        )
        for minute in range(2000)
    ]
    assert collect_rows(gold.sensor_coverage(make_df(spark, SILVER_SCHEMA, rows))) == [
        ("7", None, "b", 2000, 1799, 0.9),
        ("7", None, "timestamp", 2000, 2000, 1.0),
    ]


def test_document_lines_are_sorted_by_timestamp_then_sensor_then_text(any_scale):
    dst_ts, standard_ts = (
        datetime(2022, 10, 30, *hour_minute, tzinfo=timezone.utc)
        for hour_minute in [(6, 50), (7, 0)]
    )
    rows = [
        ("7", 1, standard_ts, 9.0, 2.5e-5),
        ("7", 1, standard_ts, 10.0, None),
        ("7", 1, dst_ts, 1.0, 2.0),
    ]
    rows += [
        ("7", 2, dst_ts, 3.0, None),
        ("7", 3, dst_ts, None, None),
        ("7", None, dst_ts, 1.0, 1.0),
    ]
    silver_df = make_df(any_scale, SILVER_SCHEMA, rows)
    documents = dict(
        collect_rows(
            gold.build_daily_documents(silver_df, gold.sensor_coverage(silver_df, 0.5)),
            "id",
            "content",
        )
    )
    assert documents == {
        "7-1-20221030": (
            "2022-10-30 01:50 | a.1: 2.0\n"
            "2022-10-30 01:50 | b: 1.0\n"
            "2022-10-30 01:00 | a.1: 2.5e-05\n"
            "2022-10-30 01:00 | a.1: null\n"
            "2022-10-30 01:00 | b: 10.0\n"
            "2022-10-30 01:00 | b: 9.0"
        ),
        "7-2-20221030": "2022-10-30 01:50 | b: 3.0",
    }


def test_documents_are_empty_without_sensor_columns(spark):
    silver_df = make_df(
        spark, "pozo string, numero_equipo long, ts timestamp", [("7", 1, 0)]
    )
    documents_df = gold.build_daily_documents(
        silver_df, gold.sensor_coverage(silver_df)
    )
    assert (documents_df.dtypes, documents_df.count()) == (
        make_df(spark, DOCUMENTS_SCHEMA, []).dtypes,
        0,
    )


def test_data_tests_report_failure_counts(spark):
    silver_df = make_df(spark, SILVER_SCHEMA, [("7", None, 0, None, None)] * 2)
    documents_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, "", "7", 1, date.min) for doc_id in ("a", "a", "a", None, None)],
    )
    results_df = gold.run_data_tests(
        silver_df, gold.sensor_coverage(silver_df), documents_df
    )
    assert results_df.count() == 11
    assert collect_rows(results_df.filter("NOT passed").drop("passed")) == [
        ("document_chunks", "id", "not_null", 5, 2),
        ("document_chunks", "id", "unique", 5, 1),
        ("lecturas_silver", "numero_equipo", "not_null", 2, 2),
        ("sensor_cobertura_real", "numero_equipo", "not_null", 1, 1),
    ]


def test_diff_documents_detects_inserts_updates_and_deletes(spark):
    old_df, new_df = (
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [
                (doc_id, text, "7", 1, date(2023, 1, 1))
                for doc_id, text in texts.items()
            ],
        )
        for texts in (
            {"same": "a", "edited": "a\nb", "gone": "a"},
            {"same": "a", "edited": "a\nc", "fresh": "d"},
        )
    )
    assert collect_rows(
        refresh.document_changes(old_df, new_df), "id", "action", "content", "old_lines"
    ) == [
        ("edited", "update", "a\nc", 2),
        ("fresh", "insert", "d", None),
        ("gone", "delete", None, 1),
    ]
