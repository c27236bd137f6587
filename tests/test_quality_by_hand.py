"""Test each data quality report against hand-computed results. Invalid inputs are synthetic."""

from datetime import date, datetime

from serieslake.quality import queries
from tests.builders import (
    bronze_file,
    daily,
    deliveries,
    delivery,
    monthly,
    approx_rows,
    payload,
    response,
    series,
)

RATE_AND_PRICE_SERIES = [series("r"), series("p", "repasse")]


def january(day):
    return date(2020, 1, day)


def january_payload(**values):
    """Build a January 2020 payload from keyword arguments such as d5='1' (day 5), preserving their order."""
    return payload(
        *((f"{int(day[1:]):02d}/01/2020", value) for day, value in values.items())
    )


def test_registry_validation(result_of):
    registry = [
        series("a"),
        series("a_x", "Ultimo", code="a"),
        series("b", table="taxa_a"),
        series("sound"),
    ]
    assert result_of(queries.registry_validation, series_registry=registry) == [
        ("a", "prefix_overlap", 1, "a_x"),
        ("a", "shared_id", 1, "a_x"),
        ("a", "shared_table", 1, "b"),
        ("a_x", "shared_id", 1, "a"),
        ("a_x", "unknown_rule", 0, None),
        ("b", "shared_table", 1, "a"),
    ]


def test_rule_mismatches(result_of):
    records = deliveries(r=monthly(1, 1, 1), p=daily(*[1] * 61), young=monthly(1, 1))
    result = result_of(
        queries.rule_mismatches,
        series_registry=[*RATE_AND_PRICE_SERIES, series("young")],
        bronze_records=records,
    )
    assert result == [
        ("p", "repasse", "ultimo", 3, 2),
        ("r", "ultimo", "repasse", 3, 0),
    ]


def test_unregistered_keys(result_of):
    records = deliveries(**{"r": daily(1), "R ": daily(1, 1), "x": daily(1)})
    result = result_of(
        queries.unregistered_keys,
        series_registry=RATE_AND_PRICE_SERIES,
        bronze_records=records,
    )
    assert result == [
        ("R ", 2, datetime(2020, 1, 3), "r"),
        ("x", 1, datetime(2020, 1, 2), None),
    ]


def test_bronze_folder_audit(result_of):
    file_names = [
        "r_2020.json",
        "r_2021.json",
        "r_2020.JSON",
        "r_old.json",
        "r_x_2020.json",
    ]
    files = [
        *(bronze_file(name, january_payload(d1="1")) for name in file_names),
        bronze_file("z_2020.json", "[{"),
    ]
    assert result_of(
        queries.bronze_folder_audit,
        series_registry=[series("r"), series("r_x")],
        bronze_files=files,
    ) == [
        ("r_2020.JSON", 0, "ignored", False, None, None),
        ("r_2020.json", 1, "regular", False, 2020, 0),
        ("r_2021.json", 1, "regular", False, 2021, 1),
        ("r_old.json", 1, "stray", False, None, None),
        ("r_x_2020.json", 2, "shared", False, 2020, 0),
        ("z_2020.json", 0, "orphan", True, 2020, None),
    ]


def test_source_reconciliation(result_of):
    files = [bronze_file("r_2020.json", january_payload(d1="1", d2="2", d3="3"))]
    responses = [
        response(1, "r", 2020, january_payload(d2="2.0", d3="9", d4="4")),
        response(2, "r", 2020, "[]", status=500),
    ]
    result = result_of(
        queries.source_reconciliation,
        series_registry=RATE_AND_PRICE_SERIES,
        bronze_files=files,
        api_responses=responses,
    )
    assert result == [
        ("r", 2020, january(1), "only_bronze", 1.0, None),
        ("r", 2020, january(3), "changed", 3.0, 9.0),
        ("r", 2020, january(4), "only_service", None, 4.0),
    ]


def test_channel_agreement(result_of):
    files = [
        bronze_file("r_2020.json", january_payload(d1="1", d2="2", d3="3", d9="9"))
    ]
    records = deliveries(r=daily(1, 2, 0, 4, 5, 6))
    result = result_of(
        queries.channel_agreement,
        series_registry=RATE_AND_PRICE_SERIES,
        bronze_files=files,
        bronze_records=records,
    )
    assert result == [("p", 0, 0, 0, 0), ("r", 2, 1, 1, 3)]


def test_month_end_order_check(result_of):
    differing_payload = january_payload(d31="2", d30="1")
    equal_payload = january_payload(d9="1", d8="1")
    files = [
        bronze_file("r_2020.json", differing_payload),
        bronze_file("s_2020.json", equal_payload),
    ]
    result = result_of(
        queries.month_end_order_check,
        series_registry=[series("r"), series("s")],
        bronze_files=files,
    )
    assert result == [("r", 2020, 1, january(31), 2.0, january(30), 1.0)]


def test_payload_schema_drift(result_of):
    first_ts = datetime(2026, 1, 1)
    second_ts = datetime(2026, 1, 2)
    drifted_response = response(
        2,
        "b",
        2020,
        '[{"valor": 1, "meta": {"deep": 1}}, {"valor": "1"}]',
        at="2026-01-02",
    )
    responses = [
        response(1, "a", 2020, '[{"valor": "1"}]'),
        drifted_response,
        drifted_response,
    ]
    assert result_of(queries.payload_schema_drift, api_responses=responses) == [
        ("meta", "object", 1, 1, second_ts, second_ts, False),
        ("valor", "number", 1, 1, second_ts, second_ts, False),
        ("valor", "string", 2, 2, first_ts, second_ts, True),
    ]


def test_service_outages(result_of):
    calls = [(1, 500), (2, None), (2, 429), (2, 200), (3, 503), (3, 404), (4, 500)]
    responses = [
        response(n, "a", 2020, None, status, f"2026-01-01 0{hour}:30")
        for n, (hour, status) in enumerate(calls)
    ]
    assert result_of(queries.service_outages, api_responses=responses) == [
        (datetime(2026, 1, 1, 1), datetime(2026, 1, 1, 3), 4, 3, 1),
        (datetime(2026, 1, 1, 4), datetime(2026, 1, 1, 5), 1, 1, 1),
    ]


def test_redundant_fetches(result_of):
    responses = [
        response(n, "a", 2020, body) for n, body in enumerate(["é", "other", "é", "é"])
    ]
    result = result_of(
        queries.redundant_fetches,
        api_responses=[*responses, responses[0], response(9, "a", 2021, "é")],
    )
    assert result == [("a", 2020, 4, 2, 4)]


def test_series_quality_profile(result_of):
    raw_records = [
        ("01/01/2020", "1"),
        ("05/01/2020", None),
        ("1/1/2020", "-7"),
        ("01/01/2020", "0,5"),
        (None, "Infinity"),
    ]
    records = [
        delivery(n, "r", *raw_record) for n, raw_record in enumerate(raw_records)
    ]
    result = result_of(
        queries.series_quality_profile,
        series_registry=RATE_AND_PRICE_SERIES,
        bronze_records=[*records, records[2]],
    )
    assert result == [("r", True, 6, 5, 2, 1, 1, 2, january(1), january(5), -7.0, 1.0)]


def test_value_outliers(result_of):
    records = deliveries(
        r=daily(1, 2, 3, 4, 5, 6, 7, 100), few=daily(1, 2, 3, 4, 5, 6, 100)
    )
    result = result_of(queries.value_outliers, bronze_records=records)
    assert result == approx_rows(("r", january(8), 100.0, 4.5, 2.0, 95.5 / 2.9652))


def test_calendar_gaps(result_of):
    # The rate series has observations on Thursday, Jan 2 and Wednesday, Jan 8; Monday, Jan 6 is a holiday.
    records = deliveries(
        r={january(2): 1, january(4): 1, january(8): 1}, p=monthly(1, None, None, 1)
    )
    holidays = [(january(6), None)]
    result = result_of(
        queries.calendar_gaps,
        series_registry=RATE_AND_PRICE_SERIES,
        bronze_records=records,
        holidays=holidays,
    )
    assert result == [
        ("p", date(2020, 2, 1), date(2020, 3, 1), 2),
        ("r", january(3), january(7), 2),
    ]


def test_month_completeness(result_of):
    # January 2020 has 23 weekdays and February has 20.
    records = deliveries(r={january(4): 1, january(30): 2, date(2020, 2, 27): 3})
    holidays = [(january(1), None), (january(31), None)]
    assert result_of(
        queries.month_completeness,
        series_registry=RATE_AND_PRICE_SERIES,
        bronze_records=records,
        holidays=holidays,
    ) == [
        ("r", 2020, 1, 2.0, january(30), 21, 1, True),
        ("r", 2020, 2, 3.0, date(2020, 2, 27), 20, 1, False),
    ]


def test_series_freshness(result_of):
    day = date(2026, 8, 11)
    received_at = datetime(2026, 8, 12)
    records = deliveries(r={day: 1, date(2026, 8, 18): 1}, p={day: 1})
    registry = [*RATE_AND_PRICE_SERIES, series("new"), series("old")]
    links = [("old", None, None)]
    result = result_of(
        queries.series_freshness,
        series_registry=registry,
        bronze_records=records,
        series_links=links,
    )
    assert result == [
        ("new", None, None, None, "never"),
        ("old", None, None, None, "retired"),
        ("p", day, received_at, 8, "fresh"),
        ("r", day, received_at, 8, "overdue"),
    ]


def test_release_calendar(result_of):
    releases = [
        ("01/01/2020", "2020-02-10"),
        ("01/02/2020", "2020-03-05"),
        ("01/02/2020", "2020-06-01"),
    ]
    records = [
        delivery(n, "p", day, "1", received_at)
        for n, (day, received_at) in enumerate(releases)
    ]
    result = result_of(
        queries.release_calendar,
        series_registry=RATE_AND_PRICE_SERIES,
        bronze_records=records,
    )
    assert result == [("p", date(2020, 3, 5), 8, date(2020, 3, 1), date(2020, 4, 8))]
