"""Small input tables that satisfy the real tables' data contracts while covering as many edge cases as possible.

All series, payloads and corrupt content here are synthetic test data.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
TIME = pa.timestamp("us")
INT = pa.int32()
LONG = pa.int64()
COLUMNS = {
    "series_registry": dict.fromkeys(
        ["chave", "id_serie", "prefixo_arquivo", "nome_tabela_pg", "regra", "grupo"],
        TEXT,
    ),
    "api_responses": {
        "response_id": LONG,
        "id_serie": TEXT,
        "ano": INT,
        "requested_at": TIME,
        "status_code": INT,
        "elapsed_ms": INT,
        "body": TEXT,
    },
    "bronze_files": {"file_name": TEXT, "modified_at": TIME, "content": TEXT},
    "bronze_records": {
        "record_id": LONG,
        "chave": TEXT,
        "received_at": TIME,
        "data": TEXT,
        "valor": TEXT,
    },
    "series_links": {"chave": TEXT, "sucessora": TEXT, "retired_on": pa.date32()},
    "holidays": {"dia": pa.date32(), "nome": TEXT},
    "events": {"event_id": LONG, "ts": TIME, "value": pa.float64()},
}

REGISTRY = [
    ("juro_base", "1", "juro_", "taxa_juro", "ultimo", "headline"),
    ("precos_geral", "2", "precos_", "taxa_precos", "repasse", "headline"),
    ("precos_núcleo", "3", "precos_núcleo_", 'taxa "d\'ouro"', "repasse", "headline"),
    ("giro", "4", "g[i]r?o*{a,b}\\", "shared_table", "ultimo", "twins"),
    ("giro ", "4", "_giro/%41+ :", "shared_table", "repasse", "twins"),
    ("clash_b", "5", "clash_", "taxa_clash ", "ultimo", "clashes"),
    ("clash_a", "6", "clash_", "taxa_clash", "ultimo", "clashes"),
    ("clash_c", "7", "clash_", "t" * 200, "repasse", "clashes"),
    ("digits", "8", "n20", "taxa_digits", "repasse", "lone"),
    ("flat", "9", "flat_", "taxa_flat", "ultimo", "headline"),
    ("no_rule", "10", "no_rule_", "taxa_no_rule", None, "faulty"),
    ("misspelt", "11", "misspelt_", "taxa_misspelt", "Repasse", "faulty"),
    ("held_back", "12", "held_", "taxa_held", "repasse", "faulty"),
    ("suffix", "none", "juro_2020.j", "taxa_suffix", "ultimo", "empty"),
]

# This local time falls in a DST gap in the test session's time zone (America/Sao_Paulo).
DST_GAP_TIME = datetime(2018, 11, 4, 0, 30)
EDGE_CASE_DATES = [
    None,
    "",
    "1/1/2020",
    "31/02/2020",
    "29/02/2023",
    "2020-01-01",
    "01/01/20",
    "01/01/2020 00:00",
    " 01/01/2020",
    "01/01/2020\n",
    "01/01/0000",
    "01/01/1500",
    "01/01/1970",
    "31/12/2062",
    "29/02/2024",
]
EDGE_CASE_VALUES = [
    None,
    "",
    "0,05",
    "0.5%",
    "-",
    "n/d",
    "−0.5",
    "0.5 (prévia)",
    "1_0",
    "NaN",
    "Infinity",
    "-Infinity",
    " 1.5 ",
    "+1.5",
    "1e-3",
    "1.5d",
    "-0.0",
    "0.0",
    "-100",
    "-250",
    "999.5",
]
CORRUPT_TEXTS = [
    "",
    " ",
    "[",
    '[{"data":"01/01/2020","val',
    '{"data":"01/01/2020","valor":"1"}',
    "<html>indisponível</html>",
    "null",
    "[null]",
    "[1]",
    '["x"]',
    "[[]]",
    '[{"data":"01/01/2020"},2]',
    "[] x",
    "[][]",
    "[],[]",
    "[{}]]",
    "[{'data':'01/01/2020'}]",
]
EDGE_CASE_OBJECTS = [
    {},
    {"data": "15/06/2020", "valor": 0.25},
    {
        "data": "16/06/2020",
        "vlr": "1",
        "nota": 'a ": 5, \\ b',
        "origem": {"valor": 3},
        "marcas": [1],
        "ok": False,
    },
    {"DATA": "17/06/2020", "valor": None, "": "s"},
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet; any not in `tables` are written empty."""
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    records = _records(rng)
    tables = {
        "series_registry": list(REGISTRY),
        "api_responses": _responses(rng),
        "bronze_files": _files(rng),
        "bronze_records": records,
        "series_links": _links(),
        "holidays": [
            (date(2025, 12, 31), None),
            (date(2025, 12, 31), "twice"),
            (date(2025, 11, 15), "a Saturday"),
        ]
        + [(date(2026, 2, day), "a whole month") for day in range(1, 29)],
        "events": _events(rng, records),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _payload(rng: random.Random, year: int) -> str:
    records = [
        {
            "data": f"{rng.choice([1, 1, 15, 28]):02d}/{rng.randint(1, 4):02d}/{year}",
            "valor": f"0.{rng.randint(1, 3)}",
        }
        for _ in range(rng.randint(1, 16))
    ]
    if rng.random() < 0.3:
        records += [
            {"data": rng.choice(EDGE_CASE_DATES), "valor": "7"},
            rng.choice(EDGE_CASE_OBJECTS),
        ]
        records += [
            {"data": f"28/{month:02d}/{year}", "valor": rng.choice(EDGE_CASE_VALUES)}
            for month in (1, 2, 12)
        ]
    return json.dumps(
        records, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 4])
    )


def _random_body(rng: random.Random, year: int) -> str:
    return rng.choices(
        [_payload(rng, year), rng.choice(CORRUPT_TEXTS), " [\n] "], [7, 2, 1]
    )[0]


def _responses(rng: random.Random) -> list[tuple]:
    start_times = [
        DST_GAP_TIME,
        datetime(2025, 12, 31),
        datetime(2025, 12, 31, 23),
        datetime(2026, 5, 1),
    ]
    delays = [timedelta(hours=hours) for hours in (0, 0, 0.25, 1, 2, 4, 24)] + [
        timedelta(days=1, microseconds=1)
    ]
    calls = []
    for series_id in [*map(str, range(1, 14)), "1 "]:
        for year in range(2014, 2028):
            start_time = rng.choice(start_times)
            for _ in range(rng.choice([0, 1, 1, 3, 6])):
                status = rng.choice(
                    [200, 200, 200, 200, 200, 206, 404, 429, 500, 503, None, None]
                )
                elapsed_ms = rng.randint(1, 900) if status else None
                body = (
                    _random_body(rng, year) if status and rng.random() < 0.95 else None
                )
                calls.append(
                    (
                        series_id,
                        year,
                        start_time + rng.choice(delays),
                        status,
                        elapsed_ms,
                        body,
                    )
                )
    return _with_ids_and_duplicates(rng, calls)


def _files(rng: random.Random) -> list[tuple]:
    files = {}
    for prefix in sorted({row[2] for row in REGISTRY[:-1]} | {"orphan_"}):
        for year in rng.sample(range(2014, 2028), 7):
            mtime = datetime(year + 1, 1, 1) - rng.choice(
                [timedelta(0), timedelta(microseconds=1), timedelta(200)]
            )
            files[f"{prefix}{year}.json"] = (mtime, _random_body(rng, year))
    edge_case_names = [
        "juro_2020.json",
        "juro_2020 (cópia).json",
        "juro_2020.json.tmp",
        "juro_2020.JSON",
        "juro_.json",
        ".json",
    ]
    for name in [
        *edge_case_names,
        "n2020.json",
        "precos_2020.json\n",
        "precos_x_0007.json",
    ]:
        files[name] = (DST_GAP_TIME, _payload(rng, 2020))
    for i, content in enumerate(CORRUPT_TEXTS):
        files[f"held_damage_{i}.json"] = (DST_GAP_TIME, content)

    def make_constant_file(count: int, value: str) -> tuple:
        records = [
            {"data": f"01/{month + 1:02d}/2016", "valor": value}
            for month in range(count)
        ]
        return DST_GAP_TIME, json.dumps(records)

    files |= dict.fromkeys(
        ["no_rule_2016.json", "misspelt_2017.json"], make_constant_file(12, "1")
    )
    files |= dict.fromkeys(
        ["misspelt_2018.json", "flat_2016.json", "flat_2017.json"],
        make_constant_file(12, "2"),
    )
    files |= dict.fromkeys(
        ["flat_2018.json", "juro_2016.json"], make_constant_file(11, "3")
    )
    return [(name, *fields) for name, fields in files.items()]


def _records(rng: random.Random) -> list[tuple]:
    days = [date(2025, 11, 1) + timedelta(offset) for offset in range(130)] + [
        date(2026, 8, 12),
        date(2018, 11, 1),
    ]
    months = [
        date(year, month, 1) for year in range(2021, 2027) for month in range(1, 13)
    ][:-5]
    daily_keys = ["juro_base", "giro", "clash_a", "flat", "no_rule", "JURO_BASE"]
    monthly_keys = [
        "precos_geral",
        "precos_núcleo",
        "giro ",
        "clash_b",
        "clash_c",
        "juro_base",
        "flat",
    ]
    monthly_keys += ["old_0", "old_7", "twin"]
    deliveries = []
    for key, dates in [
        *((key, days) for key in daily_keys),
        *((key, months) for key in monthly_keys),
    ]:
        is_clean = key in ("flat", "precos_núcleo", "clash_c")
        for day in dates:
            for _ in range(rng.choice([1, 2] if is_clean else [0, 1, 1, 1, 2, 5])):
                received = datetime(day.year, day.month, day.day) + timedelta(
                    rng.choice([-1, 0, 1, 1, 1.000001, 300])
                )
                raw_date, value = (
                    f"{day:%d/%m/%Y}",
                    f"{math.sin(day.month) + rng.randint(0, 2) / 10:.1f}",
                )
                if not is_clean and rng.random() < 0.12:
                    value = rng.choice(EDGE_CASE_VALUES)
                if not is_clean and rng.random() < 0.05:
                    raw_date = rng.choice(EDGE_CASE_DATES)
                deliveries.append(
                    (key, received, raw_date, "0.1" if key == "flat" else value)
                )
    deliveries += [
        ("juro_base", DST_GAP_TIME, "02/11/2018", value)
        for value in ("-0.0", "0.0", "0", "-0.00")
    ]
    deliveries += [
        ("giro", DST_GAP_TIME, "02/11/2018", value)
        for value in (None, None, "NaN", "NaN")
    ]
    deliveries += [
        ("digits", DST_GAP_TIME, "bad", "bad"),
        ("", DST_GAP_TIME, "02/11/2018", "1"),
    ]
    return _with_ids_and_duplicates(rng, deliveries)


def _with_ids_and_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    with_ids = [
        (row_id, *row)
        for row_id, row in zip(
            rng.sample(range(-50, 10**6), len(rows)), rows, strict=True
        )
    ]
    return with_ids + rng.choices(with_ids, k=len(rows) // 10)


def _links() -> list[tuple]:
    links = {f"old_{i + 1}": f"old_{i}" for i in range(20)}
    links |= {
        "old_0": "precos_geral",
        "twin": "precos_geral",
        "no_rule": "giro",
        "misspelt": "elsewhere",
    }
    links |= {"held_back": None, "before_closed": "held_back", "self": "self"}
    links |= {
        "ring_a": "ring_b",
        "ring_b": "ring_c",
        "ring_c": "ring_a",
        "into_ring": "ring_b",
    }
    return [(key, successor, None) for key, successor in links.items()]


def _events(rng: random.Random, records: list[tuple]) -> list[tuple]:
    arrival_times = [row[2] for row in records if row[1] == "juro_base"]
    event_times = [
        ts + timedelta(microseconds=rng.randint(-1, 1))
        for ts in rng.sample(arrival_times, 80)
    ]
    event_times += [
        None,
        None,
        DST_GAP_TIME,
        datetime(1999, 1, 1),
        datetime(2100, 1, 1),
    ]
    return _with_ids_and_duplicates(
        rng, [(ts, rng.choice([None, 10.0, 250.5])) for ts in event_times]
    )
