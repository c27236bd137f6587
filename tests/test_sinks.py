"""Tests for sink behavior under repeated, partial and failed writes."""

import gzip
import json
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import date_from_unix_date

from serieslake.filesystem import Folder
from serieslake.operators.latest import latest
from serieslake.scratch import materialize, scratch_scope, get_scratch_dir, staged
from serieslake.sinks.files import write_files
from serieslake.sinks.layered import DailyTable, KeyedTable
from serieslake.sinks.lines import YearlyLines
from serieslake.sinks.versions import Version, VersionLog
from tests.builders import fail_first_attempt, read_text_files, get_physical_plan, rows

PAIR_SCHEMA = "name string, amount int"


@pytest.fixture
def pairs(spark):
    return lambda *values: spark.createDataFrame(list(values), PAIR_SCHEMA).coalesce(1)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "pairs"), PAIR_SCHEMA, ["name"], ["name"])


def local_paths(df):
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


def fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_dir_requires_shared_checkpoint_dir_on_cluster():
    assert get_scratch_dir(fake_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(fake_session("yarn", None))


def test_scratch_scope_deletes_only_its_own_tables_on_exit(pairs):
    outer_df = materialize(pairs(("a", 1)))
    with scratch_scope(), staged(outer_df) as staged_df:
        paths = local_paths(staged_df) | local_paths(materialize(staged_df))
        assert len(paths) == 2 and all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)
    assert rows(outer_df) == [("a", 1)]


def test_published_text_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "new"))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_finds_current_version_without_directory_listing(spark, tmp_path, monkeypatch):
    version_log = VersionLog(spark, str(tmp_path))
    assert version_log.current() == Version(0, {})
    monkeypatch.delattr(Folder, "names")
    for number in range(1, 20):
        version_log.publish(Version(number, {"layer": number}))
        assert version_log.current() == Version(number, {"layer": number})


def test_finds_current_version_when_oldest_versions_are_missing(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    for number in (5, 6, 7):
        version_log.publish(Version(number, {}))
    assert version_log.current().number == 7


def test_replace_does_not_rewrite_unaffected_keys(spark, keyed, pairs):
    assert rows(keyed.read()) == []
    keyed.overwrite(
        spark.range(20_000).selectExpr("string(id) AS name", "hash(id) AS amount")
    )
    initial_df = keyed.read()
    for amount in range(4):
        keyed.replace(
            pairs((str(amount), 0), ("7", 0)), pairs(("7", amount), ("7", amount))
        )

    assert rows(keyed.lookup("7")) == [("7", 3), ("7", 3)]
    assert (initial_df.count(), keyed.read().count()) == (20_000, 20_000 - 4 + 1)
    assert local_paths(initial_df) < local_paths(keyed.read())
    assert len(keyed.versions.current().layers) == 3


def test_replace_with_no_rows_deletes_key(keyed, pairs):
    keyed.overwrite(pairs(("a", 1)))
    (superseded_file,) = local_paths(keyed.read())
    keyed.replace(pairs(("a", 0)), pairs())
    assert rows(keyed.read()) == []
    assert keyed.versions.superseded_folders() == [str(superseded_file.parents[1])]


def test_failed_merge_preserves_previous_version(lake, pairs, monkeypatch):
    table = lake.merged("pairs", PAIR_SCHEMA, ["name"], DataFrame.distinct)
    table.merge(pairs(("a", 1)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "publish_text", lambda *_: 1 / 0)
        table.merge(pairs(("a", 2)))
    assert rows(table.read()) == [("a", 1)]
    assert table.versions.superseded_folders() == []
    table.merge(pairs(("a", 1), ("a", 3)))
    assert rows(table.read()) == [("a", 1), ("a", 3)]
    assert len(table.versions.superseded_folders()) == 1


def test_repeated_merges_compact_layers(lake, pairs):
    table = lake.merged(
        "pairs", PAIR_SCHEMA, ["name"], partial(latest, keys=["name"], order=["amount"])
    )
    for amount in (3, 9, 1, 4, 0, 2):
        table.merge(pairs(("contested", amount), (str(amount), amount)))
    assert rows(table.read()) == [
        *((str(amount), amount) for amount in (0, 1, 2, 3, 4, 9)),
        ("contested", 9),
    ]
    assert len(table.versions.current().layers) <= 3


def test_daily_table_deduplicates_rows_and_pushes_down_date_filters(lake, pairs):
    table = lake.daily("pairs", PAIR_SCHEMA, "name", "day")

    def make_daily_df(*days):
        return pairs(*((f"day {day}", day) for day in days)).withColumn(
            "day", date_from_unix_date("amount")
        )

    table.add(make_daily_df(0, 1, 1, 2, 50, 99))
    table.add(make_daily_df(1, 100))
    assert rows(table.read(), "amount") == [(day,) for day in (0, 1, 2, 50, 99, 100)]
    filtered_df = table.around(make_daily_df(0, 100), margin_days=1)
    assert rows(filtered_df, "amount") == [(0,), (1,), (99,), (100,)]
    first_range_filter = (
        "And(GreaterThanOrEqual(day,1969-12-31),LessThanOrEqual(day,1970-01-02))"
    )
    assert f"PushedFilters: [Or({first_range_filter}" in get_physical_plan(filtered_df)


def test_large_append_is_shuffled_and_written_once(
    spark, lake, as_on_large_data, stored_plans, monkeypatch
):
    monkeypatch.setattr("serieslake.operators.skew.ROWS_PER_TASK", 500, raising=False)
    table = lake.daily("pairs", PAIR_SCHEMA, "name", "day")
    columns = (
        "string(id) AS name",
        "int(id) AS amount",
        "date_from_unix_date(int(id % 3)) AS day",
    )
    table.add(spark.range(4000).selectExpr(*columns))
    table.add(
        spark.range(2000, 7000).union(spark.range(6000, 9000)).selectExpr(*columns)
    )
    assert rows(table.read(), "amount") == [(number,) for number in range(9000)]

    _, plan = stored_plans
    post_shuffle_plan = plan[: plan.index("REPARTITION_BY_NUM")]
    assert "LeftAnti" in post_shuffle_plan and post_shuffle_plan.count("Exchange") == 1


def test_daily_table_compaction_skips_full_layers(spark, lake, monkeypatch):
    table = lake.daily("pairs", PAIR_SCHEMA, "name", "day")
    columns = (
        "md5(string(id)) AS name",
        "int(id) AS amount",
        "DATE'2020-01-01' AS day",
    )
    table.add(spark.range(2000).selectExpr(*columns))
    ((full_layer, size_bytes),) = table.versions.current().layers.items()
    monkeypatch.setattr(DailyTable, "full_layer_bytes", size_bytes, raising=False)
    for start in (2000, 2500, 3000):
        table.add(spark.range(start, start + 500).selectExpr(*columns))

    oldest_layer, *newer_layers = table.versions.current().layers
    assert (oldest_layer, len(newer_layers)) == (full_layer, 2)
    assert rows(table.read(), "amount") == [(number,) for number in range(3500)]


def test_log_append_is_idempotent_per_batch(lake, pairs):
    log = lake.log("pairs", PAIR_SCHEMA)
    assert rows(log.read()) == []
    for batch_id, batch in [
        (0, [("a", 1), ("b", 1)]),
        (1, [("a", 0)]),
        (1, [("a", 0)]),
    ]:
        log.append(pairs(*batch), batch_id)
    assert rows(log.read()) == [("a", 0, 1), ("a", 1, 0), ("b", 1, 0)]
    assert rows(log.current(["name"])) == [("a", 0), ("b", 1)]


def test_replace_years_overwrites_only_affected_partitions(spark, pairs, tmp_path):
    sink = YearlyLines(spark, str(tmp_path), PAIR_SCHEMA, "amount")
    sink.replace_years(pairs(("", 2020), (None, 2020), ("old", 2021)))
    initial_2020_files = set((tmp_path / "amount=2020").iterdir())
    sink.replace_years(pairs((" ação\n", 2021)))
    assert rows(sink.read()) == [(None, 2020), ("", 2020), (" ação\n", 2021)]
    assert set((tmp_path / "amount=2020").iterdir()) == initial_2020_files


def test_jsonl_sink_writes_bounded_gzip_files_and_reads_mixed_compression(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr("serieslake.sinks.lines.LINES_PER_FILE", 400, raising=False)
    sink = YearlyLines(spark, str(tmp_path), PAIR_SCHEMA, "amount")
    names = [f"ação {number:04d}" for number in range(1000)]
    sink.replace_years(pairs(*((name, 2021) for name in names)))
    compressed_contents = [path.read_bytes() for path in local_paths(sink.read())]
    texts = [
        gzip.decompress(content).decode("utf-8") for content in compressed_contents
    ]
    assert sorted(len(text.splitlines()) for text in texts) == [200, 400, 400]
    assert (
        sorted(json.loads(line)["name"] for text in texts for line in text.splitlines())
        == names
    )
    assert 4 * sum(map(len, compressed_contents)) < sum(map(len, texts))

    YearlyLines(
        spark, str(tmp_path), PAIR_SCHEMA, "amount", compression="none"
    ).replace_years(pairs(("plain", 2020)))
    assert [path.read_text() for path in tmp_path.glob("amount=2020/*.json")] == [
        '{"name":"plain"}\n'
    ]
    assert rows(sink.read()) == [*((name, 2021) for name in names), ("plain", 2020)]


def test_files_are_complete_and_counted_once_after_task_retries(
    spark, configure, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    files_df = spark.range(40, numPartitions=2).selectExpr(
        "string(id) AS file_name", "string(id * id) AS content"
    )
    assert write_files(fail_first_attempt(files_df), str(tmp_path)) == 40
    committed_files = {
        name: text
        for name, text in read_text_files(tmp_path).items()
        if not name.startswith("_drafts")
    }
    assert committed_files == {str(number): str(number**2) for number in range(40)}
