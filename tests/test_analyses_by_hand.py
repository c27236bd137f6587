"""Test each exact analytics query against hand-computed results, independently of its reference SQL."""

from datetime import date, datetime

from serieslake.analytics import queries
from serieslake.models.queries import rate_pass_through_fit
from serieslake.plans.queries import revision_summary, silver_vintages
from tests.builders import (
    bronze_file,
    daily,
    deliveries,
    delivery,
    monthly,
    approx_rows,
    payload,
    get_physical_plan,
    series,
)

RATE_AND_PRICE_SERIES = [series("r"), series("p", "repasse")]


def january(day):
    return date(2020, 1, day)


def test_period_rollup(result_of):
    records = [
        *deliveries(r={**daily(9, 1, 2), date(2020, 4, 1): 6}),
        delivery(9, "r", "01/01/2020", "3"),
    ]
    assert result_of(
        queries.period_rollup,
        series_registry=RATE_AND_PRICE_SERIES,
        bronze_records=records,
    ) == approx_rows(
        ("r", "month", january(1), 3, 3.0, 2.0, 1.0, 3.0, 2.0),
        ("r", "month", date(2020, 4, 1), 1, 6.0, 6.0, 6.0, 6.0, 6.0),
        ("r", "quarter", january(1), 3, 3.0, 2.0, 1.0, 3.0, 2.0),
        ("r", "quarter", date(2020, 4, 1), 1, 6.0, 6.0, 6.0, 6.0, 6.0),
        ("r", "year", january(1), 4, 3.0, 6.0, 1.0, 6.0, 3.0),
    )


def test_daily_forward_fill(result_of):
    records = deliveries(r=daily(1, "NaN", None, 2))
    assert result_of(
        queries.daily_forward_fill,
        series_registry=RATE_AND_PRICE_SERIES,
        bronze_records=records,
    ) == [
        ("r", january(1), 1.0, january(1), 0),
        ("r", january(2), 1.0, january(1), 1),
        ("r", january(3), 1.0, january(1), 2),
        ("r", january(4), 2.0, january(4), 0),
    ]


def test_rate_change_spells(result_of):
    records = deliveries(r=daily(1, None, "1.0", 2, 1))
    assert result_of(
        queries.rate_change_spells,
        series_registry=RATE_AND_PRICE_SERIES,
        bronze_records=records,
    ) == [
        ("r", january(1), january(3), 2, 1.0, None, None),
        ("r", january(4), january(4), 1, 2.0, 1.0, "up"),
        ("r", january(5), january(5), 1, 1.0, 2.0, "down"),
    ]


def test_rate_change_spells_final_stage_has_one_sort_and_no_aggregate(
    spark, make_tables
):
    tables = make_tables(
        series_registry=RATE_AND_PRICE_SERIES,
        bronze_records=deliveries(r=daily(1, 2, 2)),
    )
    plan = get_physical_plan(queries.rate_change_spells(spark, tables.folder))
    last_stage = plan[: plan.index("Exchange")]
    assert "Aggregate" not in last_stage and last_stage.count("Sort [") == 1


def test_rolling_rate_volatility(result_of):
    records = deliveries(r=daily(*[0] * 21, 21))
    result = result_of(
        queries.rolling_rate_volatility,
        series_registry=RATE_AND_PRICE_SERIES,
        bronze_records=records,
    )
    assert [result[0], *result[-3:]] == approx_rows(
        ("r", january(1), 0.0, None, None, None),
        ("r", january(20), 0.0, 0.0, None, None),
        ("r", january(21), 0.0, 0.0, 0.0, None),
        ("r", january(22), 21.0, 21.0, 1.0, ((20 * 1 + 400) / 20) ** 0.5),
    )


def test_monthly_compounded_rate(result_of):
    records = deliveries(r=daily(1, -100, 2))
    result = result_of(
        queries.monthly_compounded_rate,
        series_registry=RATE_AND_PRICE_SERIES,
        bronze_records=records,
    )
    assert result == approx_rows(("r", 2020, 1, 2, 1.0302, 1.0302**126))


def test_events_rate_in_force(result_of):
    records = [
        delivery(1, "juro_base", "01/01/2020", "1", at="2020-01-02"),
        delivery(2, "juro_base", "09/01/2020", "9", at="2020-01-02"),
        delivery(3, "juro_base", "01/01/2020", "2", at="2020-01-10"),
    ]
    events = [(day, datetime(2020, 1, day), 200.0) for day in (1, 9, 10)]
    assert [
        row[2:]
        for row in result_of(
            queries.events_rate_in_force, bronze_records=records, events=events
        )
    ] == [
        (None, None, None),
        (january(1), 1.0, 2.0),
        (january(1), 2.0, 4.0),
    ]


def test_events_restated_value_ignores_future_dated_records(result_of):
    records = [
        *deliveries(juro_base=daily(5, 1, None, 2), precos_geral=monthly(10, 10)),
        delivery(8, "juro_base", "01/12/2026", "50", at="2024-02-01"),
        delivery(9, "precos_geral", "01/12/2026", "50", at="2024-02-01"),
    ]
    events = [(day, datetime(2020, 1, day, 15), 100.0) for day in (2, 5)]
    result = result_of(
        queries.events_restated_value, bronze_records=records, events=events
    )
    assert [row[2:] for row in result] == approx_rows((103.02, 121.0), (None, 121.0))


def test_accumulated_variation(result_of):
    records = deliveries(p=monthly(100, *[0] * 10, 50, 10, None, 10))
    assert result_of(
        queries.accumulated_variation,
        series_registry=RATE_AND_PRICE_SERIES,
        bronze_records=records,
    )[-4:] == approx_rows(
        ("p", 2020, 11, 0.0, 2.0, None),
        ("p", 2020, 12, 50.0, 3.0, 3.0),
        ("p", 2021, 1, 10.0, 1.1, 1.65),
        ("p", 2021, 3, 10.0, None, None),
    )


def test_chained_price_index(result_of):
    records = deliveries(p=monthly(10, -100, None, 100))
    assert result_of(
        queries.chained_price_index,
        series_registry=RATE_AND_PRICE_SERIES,
        bronze_records=records,
    ) == approx_rows(("p", 2020, 1, 110.0, 2.0, 0), ("p", 2020, 4, 220.0, 1.0, 2))


def test_price_diffusion(result_of):
    values = dict(zip("abcdef", [-9, 0, 1, 3, 8, 8], strict=True))
    records = deliveries(**{key: monthly(value) for key, value in values.items()})
    registry = [series(key, "repasse") for key in values]
    result = result_of(
        queries.price_diffusion, series_registry=registry, bronze_records=records
    )
    assert result == approx_rows((2020, 1, 6, 4 / 6, 2.0, 3.0))


def test_seasonal_adjustment(result_of):
    records = deliveries(p=monthly(*[13, *[1] * 11] * 2))
    result = result_of(
        queries.seasonal_adjustment,
        series_registry=RATE_AND_PRICE_SERIES,
        bronze_records=records,
    )
    assert [result[0], result[6], result[12]] == approx_rows(
        ("p", 2020, 1, 13.0, None, 11.0, 2.0),
        ("p", 2020, 7, 1.0, 2.0, -1.0, 2.0),
        ("p", 2021, 1, 13.0, 2.0, 11.0, 2.0),
    )


def test_monthly_panel(result_of):
    records = [
        *deliveries(r=daily(1, 2) | {date(2020, 12, 5): 3}),
        delivery(9, "r", "01/02/2020", None),
    ]
    result = result_of(
        queries.monthly_panel,
        series_registry=RATE_AND_PRICE_SERIES,
        bronze_records=records,
    )
    assert result == [("r", 2020, "R", 2.0, *[None] * 10, 3.0, 3)]


def test_real_monthly_rate(result_of):
    records = deliveries(r=daily(10, 10), p=monthly(10, 5), far=monthly(1))
    registry = [*RATE_AND_PRICE_SERIES, series("far", "repasse", "other")]
    result = result_of(
        queries.real_monthly_rate, series_registry=registry, bronze_records=records
    )
    assert result == approx_rows(("r", "p", 2020, 1, 1.21, 1.1, 1.1))


def test_rate_price_lag_correlation(result_of):
    records = deliveries(r=monthly(*[0, 1] * 12), p=monthly(5, *[3, 5] * 12))
    result = result_of(
        queries.rate_price_lag_correlation,
        series_registry=RATE_AND_PRICE_SERIES,
        bronze_records=records,
    )
    assert result == approx_rows(("r", "p", 0, 24, -1.0), ("r", "p", 1, 24, 1.0))


def test_succession_resolution(result_of):
    links = {"a": "b", "b": "r", "c": "d", "d": None, "e": "f", "f": "f"}
    link_rows = [(key, successor, None) for key, successor in links.items()]
    assert result_of(
        queries.succession_resolution,
        series_registry=RATE_AND_PRICE_SERIES,
        series_links=link_rows,
    ) == [
        ("a", "continued", "r", 2, True),
        ("b", "continued", "r", 1, True),
        ("c", "closed", "d", 1, False),
        ("d", "closed", "d", 0, False),
        ("e", "loop", None, None, False),
        ("f", "loop", None, None, False),
    ]


def test_spliced_history(result_of):
    records = deliveries(
        p=monthly(None, None, 1),
        b=monthly(None, 2, 2),
        a=monthly(3, 3, 3),
        r=monthly(9),
    )
    links = [("a", "b", None), ("b", "p", None)]
    assert result_of(
        queries.spliced_history,
        series_registry=RATE_AND_PRICE_SERIES,
        series_links=links,
        bronze_records=records,
    ) == [
        ("p", 2020, 1, 3.0, "a", 2),
        ("p", 2020, 2, 2.0, "b", 1),
        ("p", 2020, 3, 1.0, "p", 0),
    ]


def test_mirror_series_groups(result_of):
    payload_ab, payload_bc, short_payload = (
        payload(*[("01/01/2020", value)] * n)
        for value, n in [("1", 12), ("2", 12), ("3", 11)]
    )
    payloads = {
        "a_2020": payload_ab,
        "b_2021": payload_ab,
        "b_2022": payload_bc,
        "c_2022": payload_bc,
        "c_2023": short_payload,
        "d_2023": short_payload,
    }
    files = [bronze_file(f"{stem}.json", content) for stem, content in payloads.items()]
    result = result_of(
        queries.mirror_series_groups,
        series_registry=list(map(series, "abcd")),
        bronze_files=files,
    )
    assert result == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]


def test_silver_vintages(result_of):
    records = [
        delivery(1, "r", "30/01/2020", "1", "2024-12-31"),
        delivery(2, "r", "31/01/2020", "2", "2025-01-01"),
    ]
    assert result_of(
        silver_vintages, series_registry=RATE_AND_PRICE_SERIES, bronze_records=records
    ) == [
        (date(2025, 1, 1), "r", 2020, 1, 1.0, january(30)),
        (date(2026, 1, 1), "r", 2020, 1, 2.0, january(31)),
    ]


def test_revision_summary(result_of):
    revisions = [
        ("01/01/2020", "6"),
        ("02/01/2020", "2"),
        ("03/01/2020", "7"),
        ("03/01/2020", "5"),
    ]
    records = [
        *deliveries(r=daily(5, 5, 5)),
        *(delivery(10 + n, "r", *record) for n, record in enumerate(revisions)),
    ]
    assert result_of(revision_summary, bronze_records=records) == approx_rows(
        ("r", 3, 2, -1.0, 2.0, 3.0)
    )


def test_rate_pass_through_fit(result_of):
    # The group means are 1 and 3 and every residual is +/-1, so R-squared is 0.5.
    records = deliveries(
        juro_base=daily(*[0] * 6, *[1] * 6), r=daily(*[0, 2] * 3, *[2, 4] * 3)
    )
    result = result_of(
        rate_pass_through_fit,
        series_registry=[*RATE_AND_PRICE_SERIES, series("juro_base")],
        bronze_records=records,
    )
    assert result == approx_rows(("r", 12, 2.0, 1.0, 0.5))
