"""Tests for silver transformation rules, rebuilds and incremental merges. Malformed records are synthetic."""

from collections import Counter
from datetime import date, datetime
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from serieslake.definitions import build_query_sql
from serieslake.operators.frames import split_by_time
from serieslake.plans import corrections, incremental, queries
from serieslake.plans.documents import parse_series_entries
from serieslake.plans.export import export_silver
from serieslake.plans.rules import month_end_rates, to_long_form, drop_superseded
from serieslake.sources.tables import Tables
from tests.builders import (
    bronze_file,
    delivery,
    payload,
    rows,
    rows_read,
    series,
    shuffled_bytes,
)
from tests.comparison import assert_same_table, run_sql

JANUARY = date(2020, 1, 1)


def read_silver_rows(lake):
    return rows(to_long_form(lake.silver.read()), "chave", "data", "valor_mensal")


def test_drop_superseded_keeps_month_end_and_invalid_entries_of_daily_series(
    make_tables,
):
    daily_records = [(f"{day:02d}/01/2020", "1") for day in range(1, 21)]
    yearly_payload = payload(
        *daily_records,
        ("31/01/2020", "n/d"),
        ("x", "2"),
        ("x", "2"),
        ("03/02/2020", None),
    )
    files = {"a_2020.json": yearly_payload, "a_2021.json": "[]", "a_2022.json": "[{"}
    tables = make_tables(
        series_registry=[series("a"), series("b", "repasse", prefix="a_")],
        bronze_files=[
            (name, datetime(2023, 1, 1), content) for name, content in files.items()
        ],
    )
    entries_df = parse_series_entries(tables.registry, tables.files)
    pruned_df = drop_superseded(entries_df)
    assert rows(pruned_df.filter("chave = 'b'")) == rows(
        entries_df.filter("chave = 'b'")
    )
    assert rows(pruned_df.filter("chave = 'a'"), "file_name", "pos", "reason") == [
        ("a_2020.json", 19, None),
        ("a_2020.json", 20, "bad_value"),
        ("a_2020.json", 21, "bad_date"),
        ("a_2020.json", 22, "bad_date"),
        ("a_2020.json", 23, None),
        ("a_2021.json", None, None),
        ("a_2022.json", None, "corrupt_file"),
    ]


def test_export_fails_on_row_count_mismatch(spark, lake, monkeypatch):
    lake.silver.overwrite(
        spark.createDataFrame([("a", 2020, 1, None, None, "A")], lake.silver.schema)
    )
    monkeypatch.setattr(
        "serieslake.plans.export.to_long_form", lambda df: to_long_form(df).dropna()
    )
    with pytest.raises(RuntimeError, match="holds 0 rows, but silver has 1"):
        export_silver(lake)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_partition_size_stays_bounded_with_many_files(
    make_tables, configure, monkeypatch, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    monkeypatch.setattr("serieslake.plans.documents.CLAIMS_PER_TASK", 10, raising=False)
    body = payload(("30/01/2020", "1"), ("31/01/2020", "2"))
    files = [bronze_file(f"a_{number}.json", body) for number in range(300)]
    tables = make_tables(series_registry=[series("a")], bronze_files=files)
    pruned_df = drop_superseded(parse_series_entries(tables.registry, tables.files))
    assert rows(pruned_df, "valor") == [(2.0,)] * 300
    assert max(Counter(rows(pruned_df.select(spark_partition_id()))).values()) <= 25


@pytest.mark.parametrize(("last_value", "most_per_record"), [("1", 16), ("n/d", 24)])
def test_shuffle_bytes_per_record_are_bounded(
    make_tables, configure, monkeypatch, last_value, most_per_record
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr("serieslake.plans.documents.CLAIMS_PER_TASK", 4)
    body = payload(*[("30/01/2020", "0.017089")] * 249, ("31/01/2020", last_value))
    files = [bronze_file(f"a_{number}.json", body) for number in range(20)]
    tables = make_tables(series_registry=[series("a")], bronze_files=files)
    entries_df = parse_series_entries(tables.registry, tables.files)
    assert entries_df.count() == 5_000
    assert 0 < shuffled_bytes(entries_df) <= 5_000 * most_per_record


def test_parsing_preserves_positions_and_keeps_raw_text_only_for_invalid_entries(
    make_tables, as_on_large_data
):
    body = payload(
        ("01/01/2020", " 1.5d"),
        ("31/02/2020", "2"),
        ("03/01/2020", None),
        ("01/01/2020", ""),
        (None, "x"),
    )
    files = {
        "a_1.json": body,
        "a_2.json": payload(("01/01/2020", "-inf")),
        "a_3.json": "[]",
        "a_4.json": "[{",
    }
    tables = make_tables(
        series_registry=[series("a")],
        bronze_files=[bronze_file(*file) for file in files.items()],
    )
    entries_df = parse_series_entries(tables.registry, tables.files)
    assert rows(
        entries_df,
        "file_name",
        "pos",
        "data",
        "valor",
        "data_text",
        "valor_text",
        "reason",
        "content",
    ) == [
        ("a_1.json", 0, JANUARY, 1.5, None, None, None, None),
        ("a_1.json", 1, None, 2.0, "31/02/2020", "2", "bad_date", None),
        ("a_1.json", 2, date(2020, 1, 3), None, None, None, None, None),
        ("a_1.json", 3, JANUARY, None, "01/01/2020", "", "bad_value", None),
        ("a_1.json", 4, None, None, None, "x", "bad_date_and_value", None),
        ("a_2.json", 0, JANUARY, float("-inf"), None, None, None, None),
        ("a_3.json", None, None, None, None, None, None, None),
        ("a_4.json", None, None, None, None, None, "corrupt_file", "[{"),
    ]


def test_incremental_merge_does_not_rewrite_existing_files(spark, make_tables, lake):
    history_df = spark.range(10 * 2_000).selectExpr(
        "id AS record_id",
        "string(id % 10) AS chave",
        "timestamp_ntz '2025-01-01' AS received_at",
        "date_format(date '2015-01-01' + int(id div 10), 'dd/MM/yyyy') AS data",
        "string(id) AS valor",
    )
    registry_df = make_tables(
        series_registry=[series(str(key), "repasse") for key in range(10)]
    ).registry
    incremental.upsert_observations(history_df, lake)
    incremental.merge_into_silver(registry_df, history_df, lake)
    tables = (lake.observations, lake.traced_silver)
    initial_file_sets = [set(table.read().inputFiles()) for table in tables]

    records = [
        *(delivery(-key, str(key), "31/12/2025", "1") for key in range(10)),
        delivery(-10, "3", "01/01/2015", "2"),
    ]
    batch_df = make_tables(bronze_records=records).records
    incremental.upsert_observations(batch_df, lake)
    changes_df = incremental.merge_into_silver(registry_df, batch_df, lake)
    assert rows(changes_df, "change_type") == [("inserted",)] * 10 + [("updated",)]
    for table, initial_files in zip(tables, initial_file_sets, strict=True):
        files = set(table.read().inputFiles())
        assert (
            initial_files < files
            and spark.read.parquet(*map(unquote, files - initial_files)).count() == 11
        )
        assert table.read().count() == 20_010


def test_revision_history_reads_unskewed_records_at_most_twice(spark, make_tables):
    records = [
        delivery(record_id, str(record_id // 4), "01/01/2020", "1")
        for record_id in range(8_000)
    ]
    data_dir = make_tables(bronze_records=records).folder
    assert (
        8_000
        <= rows_read(spark, lambda: queries.revision_history(spark, data_dir))
        <= 2 * 8_000
    )


@pytest.mark.parametrize("hot_share", [0.001, 0.9])
def test_revision_history_handles_special_values_and_duplicates(
    spark, make_tables, monkeypatch, hot_share
):
    monkeypatch.setattr("serieslake.operators.skew.HOT_SHARE", hot_share)
    values = ["-0.0", "0", "NaN", "nan", None, "n/d", None, "0.0"]
    records = [
        delivery(record_id, "a", "01/01/2020", value)
        for record_id, value in enumerate(values)
    ]
    same_id_records = [
        delivery(8, None, "01/01/2020", "1", timestamp)
        for timestamp in ("2025-01-01", "2026-01-01")
    ]
    tables = make_tables(
        bronze_records=[*records, *same_id_records, delivery(9, "a", None, "1")] * 2
    )
    actual = rows(
        queries.revision_history(spark, tables.folder),
        "chave",
        "version_no",
        "deliveries",
        "valor",
    )
    assert [(*version, str(value)) for *version, value in actual] == [
        (None, 1, 2, "1.0"),
        ("a", 1, 2, "0.0"),
        ("a", 2, 2, "nan"),
        ("a", 3, 2, "None"),
        ("a", 4, 1, "0.0"),
    ]


def test_revision_history_is_empty_for_empty_input(result_of):
    assert result_of(queries.revision_history) == []


def test_routing_is_idempotent_and_writes_each_record_to_one_table(
    spark, awkward_dir, lake
):
    records_df = Tables(spark, awkward_dir).records
    for _ in range(2):
        incremental.route_deliveries(records_df, lake)
    ids = rows(lake.accepted_records.read(), "record_id") + rows(
        lake.rejected_records.read(), "record_id"
    )
    assert sorted(ids) == rows(records_df.select("record_id").distinct())


def test_quarantine_replay_fixes_only_unambiguous_records_and_preserves_later_revisions(
    make_tables, lake
):
    tables = make_tables(
        series_registry=[series("p", "repasse")],
        bronze_records=[
            delivery(1, "p", "1/1/2020", "−0,5 %"),
            delivery(2, "p", "01/02/2020", "1", at="2020-03-01"),
            delivery(3, "p", "2020-02-01 00:00:00", "2", at="2020-04-01"),
            delivery(4, "p", "01/03/2020", "3,0", at="2020-04-01"),
            delivery(5, "p", "01/03/2020", "4", at="2020-05-01"),
            delivery(6, "p", "01/04/20", "5"),
            delivery(7, "p", "01/05/2020", "1.234,5"),
        ],
    )
    incremental.quarantine_rejects(tables.records, lake)
    incremental.merge_into_silver(tables.registry, tables.records, lake)
    changes_df = corrections.replay_quarantine(tables.registry, lake)
    assert rows(changes_df) == [
        ("p", JANUARY, -0.5, "inserted"),
        ("p", date(2020, 2, 1), 2.0, "updated"),
    ]
    assert rows(corrections.replay_quarantine(tables.registry, lake)) == []


@pytest.fixture
def replayed_backwards(spark, awkward_dir):
    """Return the edge-case records in three batches, newest first, followed by a replay of the middle batch."""
    cutoffs = [date(2025, 12, 2), date(2026, 1, 3)]
    early_df, middle_df, late_df = split_by_time(
        Tables(spark, awkward_dir).records, "received_at", cutoffs
    )
    return [late_df, middle_df, early_df, middle_df]


def test_observation_upsert_is_independent_of_batch_order(
    awkward_dir, replayed_backwards, lake
):
    for batch_df in replayed_backwards:
        incremental.upsert_observations(batch_df, lake)
    assert_same_table(
        lake.observations.read().toArrow(),
        run_sql(build_query_sql(queries.observation_upsert), awkward_dir),
    )


def test_silver_merge_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, replayed_backwards, lake
):
    registry_df = Tables(spark, awkward_dir).registry
    for batch_df in replayed_backwards:
        changes_df = incremental.merge_into_silver(registry_df, batch_df, lake)
    assert changes_df.filter(col("change_type") != "unchanged").isEmpty()
    expected = run_sql(
        build_query_sql(queries.silver_incremental_merge), awkward_dir
    ).drop_columns("change_type")
    assert_same_table(
        lake.traced_silver.read().select(expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize(
    ("threshold", "join_comes_first"), [("10m", True), ("-1", False)]
)
def test_registry_join_precedes_aggregation_only_when_broadcastable(
    make_tables, configure, capsys, threshold, join_comes_first
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    tables = make_tables()
    month_end_rates(tables.registry, tables.records).explain()
    plan = capsys.readouterr().out
    assert (plan.index("LeftSemi") > plan.index("partial_max")) == join_comes_first
