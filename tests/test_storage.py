"""Test the state of snapshots, the warehouse and scratch space after failures and reruns."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from starmart.concurrency import run_concurrently
from starmart.model import FACTS, TYPES
from starmart.sources import files
from starmart.sources.journal import CommitLog
from starmart.sources.scratch import scratch_scope, shared_folder, temporary_folder
from starmart.sources.snapshots import Snapshots
from starmart.sources.tables import (
    MIN_ROWS_TO_REPARTITION,
    read_on_all_cores,
    read_table,
)
from starmart.sources.warehouse import Warehouse
from tests.support import fact, make_df, collect_sorted


def inject_write_failure(df, column):
    """Replace a column with an expression that raises on the executors during a write."""
    error_expr = raise_error("executor lost").cast(df.schema[column].dataType)
    return df.withColumn(column, error_expr)


def make_stub_session(master, conf):
    """Return a SparkSession stub with only the attributes that ``shared_folder`` needs."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_snapshot_replacement_is_atomic(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path / "report"))
    with pytest.raises(FileNotFoundError):
        snapshots.read()

    snapshots.write(spark.range(3))
    with pytest.raises(Exception, match="executor lost"):
        snapshots.write(inject_write_failure(spark.range(5), "id"))
    (tmp_path / "report" / "version-00000007").mkdir()
    assert snapshots.read().count() == 3

    snapshots.write(snapshots.read().filter("id > 0"))
    assert collect_sorted(snapshots.read()) == [(1,), (2,)]


def test_multi_table_replacement_is_atomic(spark, warehouse):
    warehouse.replace({TYPES: make_df(spark, TYPES, [(1, "old")])})
    types_df = make_df(spark, TYPES, [(1, "new")])
    facts_df = make_df(spark, FACTS, [fact(1)])
    with pytest.raises(Exception, match="executor lost"):
        warehouse.replace(
            {TYPES: types_df, FACTS: inject_write_failure(facts_df, "hp")}
        )
    assert collect_sorted(warehouse.read(TYPES)) == [(1, "old")]
    with pytest.raises(LookupError, match="fact_stats"):
        warehouse.star()[FACTS]


def test_star_schema_reads_have_snapshot_isolation(spark, warehouse):
    warehouse.replace({TYPES: make_df(spark, TYPES, [(1, "old")])})
    previous_star = warehouse.star()
    warehouse.replace({TYPES: make_df(spark, TYPES, [(1, "new")])})
    assert collect_sorted(previous_star[TYPES]) == [(1, "old")]
    assert (
        collect_sorted(warehouse.star()[TYPES])
        == collect_sorted(warehouse.read(TYPES))
        == [(1, "new")]
    )


def test_appends_preserve_earlier_releases_and_trigger_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("starmart.sources.warehouse.MAX_FOLDERS", 3)
    stars = []
    for type_id in range(4):
        warehouse.append({TYPES: make_df(spark, TYPES, [(type_id, "type")])})
        stars.append(warehouse.star())
    assert [star[TYPES].count() for star in stars] == [1, 2, 3, 4]
    assert collect_sorted(warehouse.read(TYPES), "type_id") == [(0,), (1,), (2,), (3,)]
    assert len(warehouse.published()[TYPES]) == 2


def test_commit_log_returns_latest_entry(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path / "entry"))
    assert commit_log.latest() == {}
    for number in range(10):
        commit_log.add({"number": number})
        assert commit_log.latest() == {"number": number}


def test_warehouse_can_be_reopened_from_root_path(spark, tmp_path):
    root = str(tmp_path / "the team's warehouse")
    original_warehouse = Warehouse.open(spark, root, "first_")
    original_warehouse.replace({TYPES: make_df(spark, TYPES, [(1, "a")])})
    original_warehouse.append(
        {TYPES: make_df(spark, "type_name string, type_id bigint", [("b", 2)])}
    )
    assert collect_sorted(Warehouse.open(spark, f"{root}/", "second_").read(TYPES)) == [
        (1, "a"),
        (2, "b"),
    ]


def test_repartitions_only_tables_with_too_few_row_groups(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for num_row_groups in {1, num_cores}:
        source_df = spark.range(
            0, MIN_ROWS_TO_REPARTITION * num_row_groups, 1, num_row_groups
        )
        source_df.toDF("stat_id").write.parquet(
            f"{tmp_path}/{num_row_groups}/{FACTS.name}.parquet"
        )
        result_df = read_on_all_cores(spark, f"{tmp_path}/{num_row_groups}", FACTS)
        stored_df = read_table(spark, f"{tmp_path}/{num_row_groups}", FACTS)
        assert result_df.count() == source_df.count()
        assert result_df.sameSemantics(stored_df) == (2 * num_row_groups >= num_cores)


def test_publish_rejects_path_outside_warehouse(warehouse, sample_dir):
    with pytest.raises(ValueError, match="outside the warehouse"):
        warehouse.publish({TYPES: [f"{sample_dir}/{TYPES.name}.parquet"]})


def test_warehouse_rejects_sql_injection_in_prefix(spark, tmp_path):
    with pytest.raises(ValueError, match="prefix"):
        Warehouse(spark, str(tmp_path), "x; DROP TABLE y")


def test_shared_folder_uses_configured_checkpoint_dir_on_cluster():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert shared_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", {}))


def test_scratch_scope_deletes_only_directories_created_in_scope(spark):
    unscoped_dir = temporary_folder(spark, "outside")
    with scratch_scope():
        scoped_dirs = [temporary_folder(spark, "inside")]
        scoped_dirs += run_concurrently(
            spark, lambda: temporary_folder(spark, "in-a-thread")
        )
        assert all(files.exists(spark, path) for path in scoped_dirs)
    assert not any(files.exists(spark, path) for path in scoped_dirs)
    assert files.exists(spark, unscoped_dir)


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "release")
    files.write_text(spark, path, "primera edición")
    with pytest.raises(FileExistsError):
        files.write_text(spark, path, "second")
    assert files.read_text(spark, path) == "primera edición"
