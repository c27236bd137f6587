"""Check that streaming jobs match their reference SQL regardless of batch boundaries, batch order and failures."""

from datetime import date

import pytest
from serieslake.operators.frames import split_by_time
from serieslake.period import LOAD_PERIOD
from serieslake.streaming import queries
from serieslake.streaming.responses import BronzeLanding
from tests.builders import read_text_files, payload, response, rows, series


def test_stale_or_failed_response_does_not_overwrite_bronze_file(make_tables, lake):
    old_payload = payload(("01/01/2020", "1"))
    new_payload = payload(("01/01/2020", "2"))
    tables = make_tables(
        series_registry=[series("a"), series("b", prefix="a_")],
        api_responses=[
            response(1, "a", 2020, new_payload, at="2026-02-01"),
            response(2, "a", 2020, None, 503, at="2026-03-01"),
            response(3, "a", 2020, old_payload, at="2025-01-01"),
            response(4, "b", 2020, old_payload, at="2025-01-01"),
            response(5, "b", 2021, old_payload, at="2025-01-01"),
        ],
    )
    job = BronzeLanding(lake, tables.registry, LOAD_PERIOD)
    job.replay(
        reversed(split_by_time(tables.responses, "requested_at", [date(2026, 1, 1)]))
    )
    assert read_text_files(lake.bronze.folder) == {
        "a_2020.json": new_payload,
        "a_2021.json": old_payload,
    }
    assert rows(job.problems.read(), "response_id", "outcome") == [(2, "erro")]
