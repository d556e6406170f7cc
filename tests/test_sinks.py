import math
import threading
from datetime import UTC, date, datetime, timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from swipewatch.filesystem import FileSystem
from swipewatch.operators.panels import TimeRange
from swipewatch.schemas import MESSAGE_ID, STORED_PAYMENT, SchemaError
from swipewatch.sinks import versioned_table
from swipewatch.sinks.append_table import AppendTable
from swipewatch.sinks.database import (
    PASSWORD_VARIABLE,
    SETTING_PREFIX,
    DatabaseScores,
    DatabaseTable,
)
from swipewatch.sinks.scored_table import STORE_KEY, ScoredTable
from swipewatch.sinks.versioned_table import VersionedTable
from swipewatch.threads import run_concurrently
from swipewatch.workspace import get_checkpoint_dir
from tests.compare import assert_same_rows, collect_rows, collect_column
from tests.made_up import MIDNIGHT, make_df, make_stored_payment, utc

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}


def pairs(spark, *rows):
    return make_df(
        spark, KEY_VALUE_SCHEMA, [dict(zip(KEY_VALUE_SCHEMA, row)) for row in rows]
    )


def make_failing_df(spark):
    """Return a DataFrame whose last partition raises an error when evaluated."""
    value = F.when(F.col("id") < 3, F.col("id")).otherwise(
        F.raise_error("Made to fail by the test.")
    )
    return spark.range(0, 4, numPartitions=4).select(
        F.col("id").cast("string").alias("key"), value.alias("value")
    )


def make_stored_payments_df(spark, *timestamps):
    rows = [
        make_stored_payment(idx, trans_date_trans_time=utc(ts))
        for idx, ts in enumerate(timestamps)
    ]
    return make_df(spark, STORED_PAYMENT, rows).coalesce(1)


def test_discard_if_own_deletes_only_discardable_paths_created_by_same_instance(
    spark, tmp_path
):
    fs = FileSystem(spark, str(tmp_path))
    other_fs = FileSystem(spark, str(tmp_path))
    for owner, name, discardable in (
        (fs, "own", True),
        (fs, "kept", False),
        (other_fs, "foreign", True),
    ):
        with owner.atomic(f"{tmp_path}/{name}", discardable) as staging_dir:
            owner.keep_text(f"{staging_dir}/file", name)
    for path in *tmp_path.iterdir(), tmp_path:
        fs.discard_if_own(str(path))
    assert fs.names(str(tmp_path)) == ["foreign", "kept"]


def test_append_is_idempotent_and_matches_columns_by_name(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    with pytest.raises(PySparkException, match="Made to fail"):
        table.append(make_failing_df(spark), "one")
    table.append(pairs(spark, ("a", 1)), "one")
    table.append(pairs(spark, ("a", 1)), "one")
    AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
        pairs(spark, ("b", 2)).select("value", "key"), "two"
    )
    assert_same_rows(table.read(), [("a", 1, "one"), ("b", 2, "two")])


def test_opening_table_fails_on_schema_mismatch(spark, tmp_path):
    AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    with pytest.raises(SchemaError, match="other columns"):
        ScoredTable(spark, str(tmp_path))


@pytest.mark.parametrize("absent", [[], ["inserted_at"]])
def test_scored_files_are_partitioned_by_utc_month_and_sorted(spark, tmp_path, absent):
    timestamps = [
        "2024-11-30 23:59:59",
        "2024-12-01 00:00:00",
        "2024-11-02 08:00:00",
        "2024-11-30 23:59:59",
    ]
    ScoredTable(spark, str(tmp_path)).append(
        make_stored_payments_df(spark, *timestamps).drop(*absent), "one"
    )
    rows_by_month = {
        path.parts[-4]: pq.ParquetFile(path).read(STORE_KEY)
        for path in tmp_path.rglob("*.parquet")
    }
    ids_by_month = {
        month: rows["idx"].to_pylist() for month, rows in rows_by_month.items()
    }
    assert ids_by_month == {"month_key=202411": [2, 0, 3], "month_key=202412": [1]}


def test_read_range_prunes_date_partitions(spark, tmp_path):
    table = ScoredTable(spark, str(tmp_path))
    seconds = [-90_000, -10_801, -10_800, 0, 1, 90_000]
    table.append(
        make_df(
            spark,
            STORED_PAYMENT,
            [make_stored_payment(second, second) for second in seconds],
        ),
        "one",
    )
    in_range_df = table.read_range(TimeRange(MIDNIGHT))

    assert sorted(collect_column(in_range_df, "idx")) == [-10_800, 0]
    assert {path.split("/")[-3] for path in in_range_df.inputFiles()} == {
        f"inserted_on=2025-04-0{day}" for day in (7, 8)
    }
    empty_range_df = table.read_range(TimeRange(utc("2020-01-01")))
    assert (empty_range_df.dtypes, empty_range_df.count()) == (in_range_df.dtypes, 0)


def test_inserted_at_defaults_to_current_time_only_when_missing(spark, tmp_path):
    table = ScoredTable(spark, str(tmp_path))
    start_time = datetime.now(UTC) - timedelta(seconds=1)
    table.append(
        make_df(
            spark,
            STORED_PAYMENT,
            [make_stored_payment(0), make_stored_payment(1, inserted_at=None)],
        ),
        "one",
    )
    table.append(
        make_df(spark, STORED_PAYMENT, [make_stored_payment(2)]).drop("inserted_at"),
        "two",
    )
    provided, *defaulted = collect_column(table.read().orderBy("idx"), "inserted_at")
    assert provided == MIDNIGHT
    assert [
        start_time < ts <= datetime.now(UTC) and ts.microsecond == 0 for ts in defaulted
    ] == [True, True]


def test_append_interrupted_between_partitions_is_invisible_until_retried(
    spark, tmp_path, monkeypatch
):
    table = ScoredTable(spark, str(tmp_path))
    payments_df = make_stored_payments_df(spark, "2024-11-05", "2024-12-05")
    original_rename = FileSystem.rename

    def fail_on_december_partition(fs, source, target):
        if "month_key=202412" in target:
            raise OSError("Made to fail by the test.")
        original_rename(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="Made to fail"):
        patch.setattr(FileSystem, "rename", fail_on_december_partition)
        table.append(payments_df, "one")
    assert table.read().isEmpty()
    table.append(payments_df, "one")
    table.append(payments_df, "one")
    assert not list((tmp_path / "_writes").iterdir())
    assert_same_rows(
        table.read().select("idx", "month_key"), [(0, 202411), (1, 202412)]
    )


def test_compaction_merges_closed_days_once_into_sorted_files_and_skips_open_day(
    spark, tmp_path
):
    table = ScoredTable(spark, str(tmp_path))
    for write_id in "one", "two":
        rows = [
            make_stored_payment(3, -5, amt=math.nan),
            make_stored_payment(1, -5, amt=None),
            make_stored_payment(2, 5),
        ]
        table.append(make_df(spark, STORED_PAYMENT, rows).coalesce(1), write_id)
    rows_before = collect_rows(table.read().drop("write_id"))
    open_day_files = set(tmp_path.glob("*/*04-08/*/*.parquet"))
    table.compact(date(2025, 4, 8))
    (compacted_file,) = tmp_path.glob("*/*04-07/*/*.parquet")
    assert pq.ParquetFile(compacted_file).read()["idx"].to_pylist() == [1, 1, 3, 3]
    assert_same_rows(table.read().drop("write_id"), rows_before)
    table.compact(date(2025, 4, 8))
    assert set(tmp_path.rglob("*.parquet")) == {compacted_file, *open_day_files}


def test_compaction_is_atomic_and_supersedes_files_from_other_runs(spark, tmp_path):
    for write_id in "one", "two":
        ScoredTable(spark, str(tmp_path)).append(
            make_stored_payments_df(spark, "2024-11-05"), write_id
        )
    table = ScoredTable(spark, str(tmp_path))
    with pytest.raises(PySparkException, match="Made to fail"):
        table.merge(
            "month_key=202411/inserted_on=2025-04-08", lambda df: make_failing_df(spark)
        )
    assert (table.read().count(), table.replaced_folders()) == (2, [])

    for write_id in "one", "late":
        table.compact(date(2025, 4, 9))
        table.append(make_stored_payments_df(spark, "2024-11-05"), write_id)
    table.compact(date(2025, 4, 9))
    table.append(make_stored_payments_df(spark, "2024-11-05"), "late")
    assert (table.read().count(), len(table.read().inputFiles())) == (3, 1)
    assert [folder.rpartition("=")[2] for folder in table.replaced_folders()] == [
        "one",
        "two",
    ]


def test_compaction_skips_unchanged_partitions_and_large_old_layers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned_table, "COMPACT_AFTER_UPSERTS", 2)
    table = VersionedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        part=F.col("key").cast("int") % 2,
    )
    table.upsert(pairs(spark, *((str(key), 0) for key in range(20_000))), 0)
    for version in range(1, 5):
        table.upsert(
            pairs(spark, ("1", version), ("3", -1)),
            version,
            remove_if=F.col("value") < 0,
        )

    compacted_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{tmp_path}/merged"
    )
    assert set(collect_column(compacted_df, "key")) == {"1", "3"}
    assert collect_rows(table.read().agg(F.count("*"), F.sum("value"))) == [(19_999, 4)]


def test_upsert_updates_inserts_and_deletes_idempotently(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(
        pairs(spark, ("kept", 1), ("changed", 1), ("removed", 1), (None, 1)), 0
    )
    with pytest.raises(PySparkException, match="Made to fail"):
        table.upsert(make_failing_df(spark), 1)
    assert set(collect_column(table.read(), "value")) == {1}

    for _ in range(2):
        changes_df = pairs(spark, ("changed", 2), ("removed", 0), ("new", 2), (None, 2))
        table.upsert(changes_df, 1, remove_if=F.col("value") == 0)
    assert_same_rows(table.read(), [("kept", 1), ("changed", 2), ("new", 2), (None, 2)])
    assert set(collect_column(table.read(before=1), "value")) == {1}
    assert collect_rows(
        table.read_keys(pairs(spark, (None, 0), (None, 0), ("removed", 0)), before=2)
    ) == [(None, 2)]


def test_compaction_limits_file_count_and_retains_previous_version_for_retries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned_table, "COMPACT_AFTER_UPSERTS", 2)
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for version in range(8):
        table.upsert(
            pairs(spark, ("latest", version), (str(version), version)), version
        )

    assert_same_rows(
        table.read(),
        [("latest", 7), *((str(version), version) for version in range(8))],
    )
    assert_same_rows(
        table.read(before=7),
        [("latest", 6), *((str(version), version) for version in range(7))],
    )
    assert len(list(tmp_path.glob("*/0*"))) <= 5


def test_database_matches_columns_by_name_and_round_trips_values(spark):
    schema = {
        "idx": "bigint",
        "merchant": "string",
        "amt": "double",
        "inserted_at": "timestamp",
    }
    preserved_rows = [
        (1, "00 café  ", -0.1, utc("2024-03-10 02:30:00")),
        (2, "long " * 9000, None, MIDNIGHT),
    ]
    df = make_df(
        spark,
        schema,
        [
            dict(zip(schema, row))
            for row in [*preserved_rows, (None, None, math.nan, None)]
        ],
    )
    table = DatabaseTable.from_settings(spark)
    table.append(df)
    table.append(df.select(*reversed(schema)))
    assert_same_rows(table.read(spark), [*preserved_rows, (None, None, None, None)] * 2)
    with pytest.raises(AnalysisException, match="unexpected"):
        table.append(df.withColumn("unexpected", F.lit(1)))


def test_database_append_rejects_jvm_time_zone_with_dst(spark):
    time_zone_cls = spark._jvm.java.util.TimeZone
    original_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("Europe/Paris"))
    try:
        with pytest.raises(RuntimeError, match="zone Europe/Paris"):
            DatabaseTable.from_settings(spark).append(
                make_stored_payments_df(spark, "2024-10-27 00:30:00")
            )
    finally:
        time_zone_cls.setDefault(original_zone)


def test_database_table_uses_session_config_and_omits_password_from_repr(
    spark, configure, monkeypatch
):
    # The URL and credentials are dummy values.
    for name, value in {
        "url": "jdbc:sample://db.invalid/x",
        "table": "scores",
        "user": "tester",
    }.items():
        configure(f"{SETTING_PREFIX}.{name}", value)
    configure(f"{SETTING_PREFIX}.driver", "sample.Driver")
    monkeypatch.setenv(PASSWORD_VARIABLE, "made-up-password")
    table = DatabaseTable.from_settings(spark)
    connection_args = (
        "jdbc:sample://db.invalid/x",
        "scores",
        "tester",
        "made-up-password",
    )
    assert table == DatabaseTable(*connection_args, driver="sample.Driver")
    with pytest.raises(Exception, match="ClassNotFoundException: sample.Driver"):
        table.read(spark)
    assert "made-up-password" not in repr(table)


def test_partial_database_append_completes_after_restart(spark):
    def make_scored_df(*offsets):
        rows = [
            make_stored_payment(offset, partition_id=0, msg_offset=offset)
            for offset in offsets
        ]
        return make_df(spark, STORED_PAYMENT | MESSAGE_ID, rows)

    table = DatabaseTable.from_settings(spark)
    DatabaseScores(spark, table).append(make_scored_df(1, 2), "step-0")
    restarted_sink = DatabaseScores(spark, table)
    restarted_sink.append(make_scored_df(1, 2, 3), "step-0")
    restarted_sink.append(make_scored_df(4), "step-2")
    assert sorted(collect_column(restarted_sink.read(), "idx")) == [1, 2, 3, 4]


def test_cluster_requires_checkpoint_dir_and_database_config():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs://cluster/work/"})
        )
        == "hdfs://cluster/work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
    with pytest.raises(RuntimeError, match="cannot reach a database"):
        DatabaseTable.from_settings(make_cluster_session({}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    failure_event, results = threading.Event(), []

    def fail():
        failure_event.set()
        raise OSError("Made to fail by the test.")

    def count_after_failure():
        failure_event.wait()
        results.append(spark.range(10).count())

    with pytest.raises(OSError, match="Made to fail"):
        run_concurrently(spark, fail, count_after_failure)
    assert results == [10]
