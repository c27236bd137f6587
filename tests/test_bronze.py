"""Test bronze ingestion and maintenance on a real filesystem. Corrupt files and responses are synthetic."""

import os
import re

import pytest

from serieslake.period import Period
from serieslake.plans import upkeep
from serieslake.sources.service import RecordedTransport, SeriesService
from tests.builders import (
    read_text_files,
    modification_times,
    payload,
    write_text_files,
    response,
    rows,
    series,
)

YEARS = Period(2020, 2025)
OLD_PAYLOAD = payload(("01/01/2020", "1"))
NEW_PAYLOAD = '[{"valor": "2", "data": "02/01/2020", "nota": "revisão"}, {"data": "01/01/2020", "valor": 1.0}]'


@pytest.fixture
def given(make_tables):
    """Return a factory that builds tables for series 'a' and a service that replays the given responses."""

    def build(*responses):
        tables = make_tables(series_registry=[series("a")], api_responses=responses)
        return tables, SeriesService(RecordedTransport(tables.responses))

    return build


def backdate(directory):
    june_2021_timestamp = 1_622_505_600
    for path in modification_times(directory):
        os.utime(path, (0, june_2021_timestamp))


def test_bronze_ignores_partially_written_staging_files(lake):
    write_text_files(
        f"{lake.bronze.folder}/_drafts",
        {"a_2020.json": NEW_PAYLOAD[:20], "a_2021.json": ""},
    )
    assert rows(lake.bronze.documents()) == []


def test_refresh_overwrites_only_open_years_with_newer_valid_response(given, lake):
    tables, _ = given(
        response(1, "a", 2020, NEW_PAYLOAD),
        response(2, "a", 2021, NEW_PAYLOAD),
        response(3, "a", 2021, "[]"),
        response(4, "a", 2022, NEW_PAYLOAD, at="2021-01-01"),
    )
    write_text_files(
        lake.bronze.folder,
        dict.fromkeys(["a_2020.json", "a_2021.json", "a_2022.json"], OLD_PAYLOAD),
    )
    backdate(lake.bronze.folder)
    report = upkeep.refresh_open_years(
        tables.registry, tables.responses, lake.bronze, YEARS
    )
    assert rows(report) == [("a", 2021, 2, 1, 2, 1), ("a", 2022, None, 1, 1, 0)]
    assert read_text_files(lake.bronze.folder) == {
        "a_2020.json": OLD_PAYLOAD,
        "a_2021.json": NEW_PAYLOAD,
        "a_2022.json": OLD_PAYLOAD,
    }


def test_compaction_preserves_records_and_positions_and_is_idempotent(spark, lake):
    write_text_files(
        lake.bronze.folder,
        {
            "a_2020.json": NEW_PAYLOAD,
            "b_2020.json": OLD_PAYLOAD,
            "a_2021.json": "<html>",
            "note.json": OLD_PAYLOAD,
        },
    )
    for _ in range(2):
        assert rows(upkeep.compact_documents(lake)) == [
            (2020, 2, 0, 3, 0, 2),
            (2021, 1, 1, 0, 0, 0),
        ]
    assert rows(lake.bronze_compacted.read()) == [
        ("a_2020.json", 0, "02/01/2020", "2", 2020),
        ("a_2020.json", 1, "01/01/2020", "1.0", 2020),
        ("b_2020.json", 0, "01/01/2020", "1", 2020),
    ]
    assert len(lake.bronze_compacted.read().inputFiles()) == 1
    quarantine = spark.read.parquet(lake.path("quarantine/compaction"))
    assert set(rows(quarantine, "file_name", "content")) == {("a_2021.json", "<html>")}
