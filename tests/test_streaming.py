"""Streaming results match batch results despite out-of-order rows and job crashes."""

from datetime import datetime, timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.feature_store.online import get_initial_load_rows
from shoptrail.feature_store.views import ITEM_VIEW, VISITOR_VIEW
from shoptrail.functions.times import MINUTE_MS, epoch_ms
from shoptrail.queries import inputs, streams
from shoptrail.sources.tables import (
    INPUT_TABLES,
    read_input,
    stream_files,
    stream_input,
)
from shoptrail.streaming import clicks, serving
from shoptrail.streaming.late_events import FinalizedHourlyActivityJob
from shoptrail.streaming.snapshots import SnapshotLoad
from tests.support import (
    arrow_table,
    assert_matches_sql,
    collect_sorted_rows,
    run_ahead,
)

NUM_DELIVERIES = 3


def request_answers(spark, folder, data_dir):
    view = VISITOR_VIEW.only("total_views", "cart_rate")
    online_features = get_initial_load_rows(
        view, read_input(spark, data_dir, "visitor_feature_log"), inputs.AS_OF
    )
    model = inputs.serving_model(spark, data_dir)
    return serving.RequestServingJob(spark, folder, view, online_features, model)


def make_job_factory(job_cls, *job_args):
    return lambda spark, folder, _: job_cls(spark, folder, *job_args)


JOBS = {
    "clean_events": (
        make_job_factory(clicks.CleanEventsJob),
        "click_log",
        streams.STREAM_CLEAN_EVENTS_SQL,
    ),
    "hours": (
        make_job_factory(clicks.HourlyActivityJob),
        "click_log",
        streams.STREAM_ACTIVITY_WINDOWS_SQL,
    ),
    "sessions": (
        make_job_factory(clicks.VisitorSessionsJob),
        "click_log",
        streams.STREAM_VISITOR_SESSIONS_SQL,
    ),
    "ledger": (
        make_job_factory(clicks.QualityChecksJob, inputs.END_OF_TRAFFIC),
        "click_log",
        streams.STREAM_QUALITY_LEDGER_SQL,
    ),
    "attributes": (
        make_job_factory(serving.ItemAttributesJob),
        "property_log",
        streams.STREAM_ITEM_ATTRIBUTES_SQL,
    ),
    "online": (
        make_job_factory(serving.OnlineFeaturesJob, ITEM_VIEW),
        "item_feature_log",
        streams.MATERIALIZE_STREAM_SQL,
    ),
    "requests": (
        request_answers,
        "lookup_requests",
        streams.STREAM_REQUEST_SERVING_SQL,
    ),
}


def crash_before_commit(job, stream):
    """Fail the job after it writes a micro-batch but before Spark commits it to the checkpoint."""
    original_write = job.write

    def write_and_crash(df, batch):
        original_write(df, batch)
        raise OSError("made up for the test")

    with patch.object(job, "write", write_and_crash):
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            job.catch_up(stream)


def replay(spark, data_dir, folder, job_name):
    create_job, table_name, expected_sql = JOBS[job_name]
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
    stream = stream_files(spark, f"{folder}/*.parquet", INPUT_TABLES[table_name])
    downstream_job = clicks.ItemDemandJob(spark, f"{folder}/downstream")
    for batch_index in range(NUM_DELIVERIES):
        pq.write_table(
            rows[batch_index::NUM_DELIVERIES], folder / f"{batch_index}.parquet"
        )
        if batch_index == 1:
            crash_before_commit(create_job(spark, f"{folder}/job", data_dir), stream)
        job = create_job(spark, f"{folder}/job", data_dir)
        job.catch_up(stream)
        if job_name == "clean_events":
            downstream_job.catch_up(job.follow())
    assert_matches_sql(job.read(), expected_sql, data_dir)
    if job_name == "clean_events":
        assert_matches_sql(
            downstream_job.read(), streams.STREAM_ITEM_FEATURES_SQL, data_dir
        )


@pytest.fixture(scope="module")
def replayed(request, spark, odd_tables, tmp_path_factory):
    job_dirs = {name: tmp_path_factory.mktemp(name) for name in JOBS}
    with run_ahead(
        request, lambda name: replay(spark, odd_tables, job_dirs[name], name)
    ) as wait:
        yield wait


def test_each_landed_file_is_loaded_exactly_once(spark, odd_tables, tmp_path):
    raw = inputs.new_workspace(spark).raw
    lines = inputs.source_lines(spark, odd_tables)
    for day in "312":
        raw.land_lines(lines.filter(F.col("snapshot_id").startswith(f"2025060{day}")))
        job = SnapshotLoad(raw, str(tmp_path))
        if day == "1":
            crash_before_commit(job, job.landed_files())
        job.catch_up(job.landed_files())
    assert_matches_sql(job.read(), streams.STREAM_SNAPSHOT_LOAD_SQL, odd_tables)


@pytest.mark.parametrize("name", JOBS)
def test_crash_recovery_does_not_lose_or_duplicate_rows(replayed, name):
    replayed(name=name)


def test_stream_config_does_not_leak_into_session(spark, odd_tables, tmp_path):
    job = serving.ItemAttributesJob(spark, str(tmp_path))
    conf_before = spark.conf.getAll
    stream = stream_input(spark, odd_tables, "property_log")
    job.catch_up(stream, {"spark.sql.shuffle.partitions": "2"})
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 2
    assert spark.conf.getAll == conf_before


def test_hourly_window_is_emitted_once_and_late_events_are_diverted(spark, tmp_path):
    start = datetime(2025, 6, 1)

    def make_view(event_minute, arrival_minute, visitor_id=1):
        timestamps = (
            epoch_ms(start) + offset * MINUTE_MS
            for offset in (arrival_minute, event_minute)
        )
        return *timestamps, visitor_id, "view", 1, None

    # An event timestamped weeks in the future must not finalize any window.
    future_event = make_view(60_000, 11)
    undated_event = (epoch_ms(start), None, 1, "view", 1, None)
    batches = [
        [
            make_view(10, 10),
            make_view(10, 12),
            make_view(20, 20, 2),
            make_view(70, 65),
            future_event,
            undated_event,
        ],
        [make_view(30, 89), make_view(35, 90), make_view(70, 91), make_view(95, 95)],
        [make_view(40, 41), make_view(80, 149), make_view(150, 150)],
    ]
    stream = stream_files(spark, f"{tmp_path}/*.parquet", schemas.ARRIVALS)
    for batch_index, rows in enumerate(batches):
        pq.write_table(
            arrow_table(rows, schemas.ARRIVALS), tmp_path / f"{batch_index}.parquet"
        )
        job = FinalizedHourlyActivityJob(
            spark, f"{tmp_path}/job", timedelta(minutes=30)
        )
        if batch_index == 1:
            crash_before_commit(job, stream)
        job.catch_up(stream)

    assert collect_sorted_rows(job.lateness_report()) == [
        (start, 3, 3, 0, 0, 2, 2, 0, True),
        (start + timedelta(hours=1), 3, 3, 0, 0, 1, 0, 0, True),
        (start + timedelta(hours=2), 1, 1, 0, 0, 1, 0, 0, False),
        (start + timedelta(hours=1_000), 0, 0, 0, 0, 0, 0, 1, False),
    ]
    assert collect_sorted_rows(job.diverted_events()) == [
        (*undated_event, "undated"),
        (*future_event, "future"),
        (*make_view(40, 41), "late"),
        (*make_view(35, 90), "late"),
    ]
