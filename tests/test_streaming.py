"""Test streaming job state across micro-batches and recovery from failures before a commit."""

from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from starmart.model import (
    BANDS,
    CSV_RECORDS,
    FACTS,
    GENERATIONS,
    INCOMING_TABLES,
    STAGING,
    TYPES,
)
from starmart.plans.integrity import rule_report
from starmart.plans.modelling import reconstruct_creatures
from starmart.streaming.backfill import backfill, read_inbox
from starmart.streaming.job import LARGE_STATE_CONFIG
from starmart.streaming.loads import CsvLanding, ModelLoad, StatsUpsert
from starmart.streaming.monitors import DuplicateMonitor, LoadAudit, TypePower
from starmart.streaming.sinks import AtomicBatchSink, UpsertSink
from tests.support import (
    LOOKUPS,
    NOON,
    csv_body,
    fact,
    make_df,
    collect_sorted,
    make_staged_row,
)

OLD_TIMESTAMP = NOON - timedelta(days=400)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that runs a job on one micro-batch.

    With ``crash``, the job fails between writing and committing the batch, then is restarted.
    """
    input_dir, batch_ids = tmp_path / "inbox", count()

    def run_batch(job, table, rows, crash=False):
        make_df(spark, table, rows).write.parquet(f"{input_dir}/{next(batch_ids)}")
        stream_df = read_inbox(spark, str(input_dir), table.schema)
        if crash:

            def write_then_fail(batch_df, batch_id):
                type(job).write_batch(job, batch_df, batch_id)
                raise RuntimeError("stopped before the commit")

            job.write_batch = write_then_fail
            with pytest.raises(
                StreamingQueryException, match="stopped before the commit"
            ):
                job.start(stream_df).awaitTermination()
            del job.write_batch
        job.start(stream_df).awaitTermination()

    return run_batch


def test_csv_records_are_ingested_exactly_once_with_increasing_ids(
    spark, folder, deliver
):
    def make_record(record_no, body):
        return "a.csv", record_no, body, NOON

    job = CsvLanding(spark, folder)
    first_batch = [
        make_record(0, "header"),
        make_record(1, csv_body(make_staged_row(1))),
        make_record(2, "too,few"),
    ]
    deliver(job, CSV_RECORDS, first_batch)
    deliver(
        job,
        CSV_RECORDS,
        [*first_batch, make_record(3, csv_body(make_staged_row(3, habitat="")))],
        crash=True,
    )

    record_1, record_3 = job.staging().orderBy("record_no").collect()
    assert 0 < record_1.raw_id < record_3.raw_id
    assert (record_1.habitat, record_3.habitat, record_3.name) == (
        None,
        "",
        "creature-3",
    )
    assert collect_sorted(job.quarantine()) == [
        (*make_record(2, "too,few"), "field_count")
    ]


def test_incremental_model_load_preserves_surrogate_keys(
    spark, folder, deliver, warehouse
):
    job = ModelLoad(
        spark, folder, *(make_df(spark, t, LOOKUPS[t]) for t in (GENERATIONS, BANDS))
    )
    deliver(
        job,
        STAGING,
        [
            make_staged_row(1, abilities="grow"),
            make_staged_row(2, hp="0", type_1="Alloy"),
        ],
    )
    assert collect_sorted(job.star()[TYPES]) == [(1, "Moss")]

    deliver(
        job,
        STAGING,
        [make_staged_row(3, type_2="Ember", abilities="blaze;grow")],
        crash=True,
    )
    assert collect_sorted(job.star()[TYPES]) == [(1, "Moss"), (2, "Ember")]
    loaded_rows = collect_sorted(
        reconstruct_creatures(job.star()),
        "source_raw_id",
        "type_1",
        "type_2",
        "ability_count",
    )
    assert loaded_rows == [(1, "Moss", None, 1), (3, "Moss", "Ember", 2)]
    assert collect_sorted(job.quarantine(), "raw_id", "broken_rules") == [
        (2, ["hp:out_of_range"])
    ]

    warehouse.replace(job.star().frames())
    assert rule_report(warehouse.star()).filter("violations > 0").isEmpty()


def test_late_arriving_stats_do_not_overwrite_newer_records(spark, folder, deliver):
    def make_update(offer_id, creature_id, **overrides):
        return {"offer_id": offer_id, **fact(creature_id, **overrides)}

    job = StatsUpsert(spark, folder, make_df(spark, FACTS, [fact(1), fact(2)]))
    deliver(job, INCOMING_TABLES[FACTS], [make_update(5, 1, hp=75)])
    assert collect_sorted(spark.table(job.view), "creature_id", "offer_id") == [
        (1, 5),
        (2, None),
    ]

    late_batch = [
        make_update(4, 1, hp=74),
        make_update(6, 2, loaded_at=OLD_TIMESTAMP),
        make_update(7, 3),
        make_update(8, 3, hp=0),
    ]
    deliver(job, INCOMING_TABLES[FACTS], late_batch, crash=True)
    facts = collect_sorted(job.facts(), "creature_id", "offer_id", "hp")
    assert facts == [(1, 5, 75), (2, None, 50), (3, 7, 50)]
    assert collect_sorted(job.quarantine(), "offer_id", "rule") == [(8, "check")]


def test_load_audit_counts_late_rows_by_event_date(spark, folder, deliver):
    job = LoadAudit(spark, folder)
    deliver(job, STAGING, [make_staged_row(1)])
    assert collect_sorted(job.report(), "load_day", "loaded_rows") == [(NOON.date(), 1)]
    rows = [
        make_staged_row(2, loaded_at=OLD_TIMESTAMP),
        make_staged_row(3, name=" "),
        make_staged_row(4, loaded_at=None),
    ]
    deliver(job, STAGING, rows, crash=True)
    assert collect_sorted(job.report(), "load_day", "loaded_rows", "missing_name") == [
        (OLD_TIMESTAMP.date(), 1, 0),
        (NOON.date(), 2, 1),
        (None, 1, 0),
    ]


def test_duplicate_monitor_detects_duplicates_across_batches(spark, folder, deliver):
    def make_row(raw_id, name):
        return make_staged_row(raw_id, catalog_number="1", name=name, loaded_at=None)

    job = DuplicateMonitor(spark, folder)
    deliver(job, STAGING, [make_row(5, "a"), make_row(6, None), make_row(7, None)])
    assert collect_sorted(spark.newSession().table(job.view)) == [
        ("1", None, 2, 6, 7, None)
    ]
    deliver(
        job, STAGING, [make_row(1, "a"), make_row(2, None), make_row(3, "")], crash=True
    )
    assert collect_sorted(job.report()) == [
        ("1", "a", 2, 1, 5, None),
        ("1", None, 3, 2, 7, None),
    ]


def test_power_by_type_updates_after_every_batch(spark, folder, deliver):
    job = TypePower(spark, folder, make_df(spark, TYPES, LOOKUPS[TYPES]))
    deliver(job, FACTS, [fact(1, stat_total=301)])
    assert collect_sorted(job.report(), "creatures", "mean_total") == [(1, 301.0)]
    deliver(job, FACTS, [fact(2, type_2_id=1)], crash=True)
    assert collect_sorted(job.report(), "creatures", "mean_total") == [(3, 300.33)]


def test_job_keeps_running_with_trigger_interval(spark, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = LoadAudit(spark, folder)
    query = job.start(
        read_inbox(spark, str(input_dir), STAGING.schema), interval="200 milliseconds"
    )
    try:
        for batch_number in (1, 2):
            make_df(spark, STAGING, [make_staged_row(batch_number)]).write.parquet(
                f"{tmp_path}/{batch_number}"
            )
            (tmp_path / str(batch_number)).rename(input_dir / str(batch_number))
            # The first call can return early if a file listing began before the new files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted(job.report(), "loaded_rows") == [(batch_number,)]
    finally:
        query.stop()


def test_job_applies_config_in_isolated_session(spark, folder, tmp_path, monkeypatch):
    session, captured_conf = spark.newSession(), {}
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    make_df(spark, STAGING, [make_staged_row(1)]).write.parquet(f"{tmp_path}/inbox")
    job = DuplicateMonitor(session, folder)

    def capture_conf_and_write(batch_df, batch_id):
        captured_conf.update(batch_df.sparkSession.conf.getAll)
        DuplicateMonitor.write_batch(job, batch_df, batch_id)

    job.write_batch = capture_conf_and_write
    monkeypatch.setattr(
        session.conf, "set", lambda *_: pytest.fail("The session was changed")
    )
    job.start(
        read_inbox(session, f"{tmp_path}/inbox", STAGING.schema)
    ).awaitTermination()
    assert (
        captured_conf.items()
        >= {**LARGE_STATE_CONFIG, "spark.sql.session.timeZone": "Asia/Tokyo"}.items()
    )
    assert not any(session.conf.get(key, None) for key in LARGE_STATE_CONFIG)


def test_backfill_produces_single_compacted_table(spark, folder):
    updates_df = make_df(
        spark, INCOMING_TABLES[FACTS], [{"offer_id": 1, **fact(1, hp=75)}]
    )
    facts_df = make_df(spark, FACTS, [fact(1), fact(2)])
    job = backfill(updates_df, lambda: StatsUpsert(spark, folder, facts_df))
    assert collect_sorted(job.facts(), "creature_id", "hp") == [(1, 75), (2, 50)]
    assert all("/table/" in path for path in job.facts().inputFiles())


def test_partially_written_batch_is_not_visible(spark, folder):
    sink = AtomicBatchSink(spark, folder)
    df = spark.range(2)
    with pytest.raises(RuntimeError), sink.writing(0) as pending_batch:
        pending_batch.add("numbers", df)
        raise RuntimeError("stopped between two outputs")
    assert sink.current().read("numbers", df.schema).isEmpty()


def test_batch_directories_are_compacted(spark, folder, monkeypatch):
    monkeypatch.setattr("starmart.streaming.sinks.FOLDERS_PER_MERGE", 3)
    sink = AtomicBatchSink(spark, folder)
    for batch_id in (*range(9), 8, 9):
        with sink.writing(batch_id) as pending_batch:
            pending_batch.add("numbers", spark.range(batch_id, batch_id + 1, 1, 1))
    numbers_df = sink.current().read("numbers", spark.range(0).schema)
    assert collect_sorted(numbers_df) == [(number,) for number in range(10)]
    assert len(sink.current().folders("numbers")) == 2


def test_upsert_sink_is_consistent_across_compaction(spark, folder):
    schema, expected = "key int, version int", {1: 5, 2: 5}
    initial_df = make_df(spark, schema, expected.items())
    sink = UpsertSink(
        spark, folder, "keyed_output", initial_df, ["key"], ["version"], 2
    )
    batches = [{1: 4, 3: 1}, {2: 6}, {3: 2, 2: 1}, {4: 1}]
    for batch_id in (0, 1, 1, 2, 3):
        sink.merge(make_df(spark, schema, batches[batch_id].items()), batch_id)
        expected |= {
            key: max(version, expected.get(key, 0))
            for key, version in batches[batch_id].items()
        }
        assert collect_sorted(sink.read()) == sorted(expected.items())
    assert all("/table/" in path for path in sink.read().inputFiles())
