"""Test that sketch-based estimates match the exact values within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import datetime, time, timedelta

import numpy as np
import pytest

from serieslake.analytics import queries
from tests.builders import rows
from tests.comparison import select

DATA = ["medium_dir", "awkward_dir"]


@pytest.mark.parametrize("data", DATA)
def test_lag_quantiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    lags = defaultdict(list)
    deliveries_sql = "regra, received_at, day FROM deliveries JOIN series_registry USING (chave) WHERE day IS NOT NULL"
    for rule, received_at, day in select(deliveries_sql, data_dir):
        if rule in ("ultimo", "repasse"):
            lags[rule, received_at.year].append(
                (received_at - datetime.combine(day, time())) / timedelta(days=1)
            )

    result = rows(queries.approx_delivery_lag_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == sorted(
        (*group, len(values)) for group, values in lags.items()
    )
    for rule, year, count, *estimates in result:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = (
                np.flatnonzero(np.abs(np.sort(lags[rule, year]) - estimate) < 1e-9) + 1
            )
            assert np.abs(ranks - quantile * count).min() <= 0.002 * count + 1


@pytest.mark.parametrize("data", DATA)
def test_distinct_counts_are_within_five_percent_at_every_rollup_level(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    pairs_by_period = defaultdict(list)
    for key, received_at, raw_date in select(
        "chave, received_at, data FROM bronze_records", data_dir
    ):
        for period in (f"{received_at:%Y-%m}", f"{received_at:%Y}", "all"):
            pairs_by_period[period].append((key, raw_date))

    result = rows(queries.approx_distinct_observations(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (period, len(pairs)) for period, pairs in pairs_by_period.items()
    )
    for period, _, key_count, observation_count in result:
        pairs = set(pairs_by_period[period])
        assert key_count == pytest.approx(
            len({key for key, _ in pairs}), rel=0.05, abs=3
        )
        assert observation_count == pytest.approx(
            sum(raw_date is not None for _, raw_date in pairs), rel=0.05, abs=3
        )


def test_detects_heavy_hitters_when_key_cardinality_exceeds_sketch_capacity(
    spark, make_tables
):
    keys = [f"light_{i}" for i in range(60_000)] + ["hot"] * 38_000
    keys += [f"edge_{size}" for size in (390, 500, 510, 600) for _ in range(size)]
    np.random.default_rng(8).shuffle(keys)
    records = [
        (record_id, key, datetime(2025, 1, 1), None, None)
        for record_id, key in enumerate(keys)
    ]
    tables = make_tables(
        bronze_records=[*records, (-1, "", datetime(2024, 12, 31), None, None)]
    )

    row_2024, *rows_2025 = rows(queries.approx_heavy_series(spark, tables.folder))
    assert row_2024 == (2024, "", 1, 1)
    assert [key for _, key, _, _ in rows_2025] == [
        "edge_500",
        "edge_510",
        "edge_600",
        "hot",
    ]
    counts = Counter(keys)
    for _, key, estimate, total in rows_2025:
        assert total == len(keys) and abs(estimate - counts[key]) <= 0.0005 * total
