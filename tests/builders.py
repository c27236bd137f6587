"""Test helpers for building input rows and inspecting results."""

import json
import re
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pytest import approx


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, with each operator above its inputs."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_bytes(df: DataFrame) -> int:
    """Return the in-memory size of all rows shuffled to compute `df`. Adaptive query execution must be disabled."""

    def sum_shuffle_bytes(node) -> int:
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total number of rows scanned while `action` runs, including rows from scratch tables."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but make every task that reads them fail at the end of its first attempt."""

    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(fail_after_last_batch, df.schema)


def series(
    key: str, rule: str | None = "ultimo", group: str = "all", **changes: str
) -> tuple:
    """Build a registry row, deriving its code, prefix and table from `key` unless overridden in `changes`."""
    fields = {"code": key, "prefix": f"{key}_", "table": f"taxa_{key}"} | changes
    return key, *fields.values(), rule, group


def payload(*records: tuple[str | None, str | None]) -> str:
    return json.dumps(
        [{"data": day, "valor": value} for day, value in records],
        indent=4,
        ensure_ascii=False,
    )


def response(
    response_id: int,
    series_id: str,
    year: int,
    body: str | None,
    status: int | None = 200,
    at: str = "2026-01-01",
) -> tuple:
    return response_id, series_id, year, datetime.fromisoformat(at), status, 100, body


def delivery(
    record_id: int, key: str, day: str | None, value: str | None, at: str = "2026-01-01"
) -> tuple:
    return record_id, key, datetime.fromisoformat(at), day, value


def write_text_files(directory: str, files: dict[str, str]) -> None:
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        Path(directory, name).write_text(content, encoding="utf-8")


def read_text_files(directory: str) -> dict[str, str]:
    """Read all files under `directory` recursively, keyed by relative path without the hash shard prefix."""
    paths = (path for path in Path(directory).rglob("*") if path.is_file())
    return {
        re.sub(r"^shard=../", "", str(path.relative_to(directory))): path.read_text(
            "utf-8"
        )
        for path in paths
    }


def modification_times(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def deliveries(**values_by_key: dict[date, object]) -> list[tuple]:
    """Build one bronze record per key and date, each received on the following day."""
    observations = (
        (key, day, value)
        for key, values in values_by_key.items()
        for day, value in values.items()
    )
    return [
        delivery(record_id, key, f"{day:%d/%m/%Y}", str(value), str(day + timedelta(1)))
        for record_id, (key, day, value) in enumerate(observations)
    ]


def daily(*values: object) -> dict[date, object]:
    """Assign the values to consecutive days starting on Wednesday, 1 January 2020. None skips a day."""
    return {
        date(2020, 1, 1) + timedelta(n): value
        for n, value in enumerate(values)
        if value is not None
    }


def monthly(*values: object) -> dict[date, object]:
    """Assign the values to consecutive months starting in January 2020. None skips a month."""
    return {
        date(2020 + n // 12, n % 12 + 1, 1): value
        for n, value in enumerate(values)
        if value is not None
    }


def bronze_file(name: str, content: str) -> tuple:
    return name, datetime(2026, 1, 1), content


def approx_rows(*expected: tuple) -> list:
    """Wrap the floats in the expected rows in `approx` to tolerate rounding errors."""
    return [
        tuple(
            approx(value, abs=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in expected
    ]
