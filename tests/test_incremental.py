"""Test that incremental results are unaffected by batching, arrival order, replays and crashes."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from dealwright.plans.catalog import all_jobs
from dealwright.plans.changes import jobs as changes
from dealwright.plans.live import jobs as live
from dealwright.plans.marts import jobs as marts
from dealwright.sources import warehouse as warehouse_module
from dealwright.sources.warehouse import BUCKETS_SETTING, DEFAULT_BUCKETS, Warehouse
from dealwright.streaming.runner import TriggerConfig
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, column, rows
from tests.support.plans import written_plans
from tests.support.tables import deal, append_table_file, update, utc, write_tables

STREAMING_JOBS = sorted(name for name in all_jobs() if name.startswith("stream_"))


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def crash_at_batch(monkeypatch, batch_number, published):
    """Crash at the given 1-based batch: just after its commit if ``published``, else before."""
    original_publish, batches = Warehouse.publish, []

    def publish_with_crash(warehouse, commit):
        if commit.marks != warehouse.current.marks:
            batches.append(commit)
        if len(batches) != batch_number or published:
            original_publish(warehouse, commit)
        if len(batches) == batch_number:
            monkeypatch.undo()
            raise SimulatedCrash("stopped on purpose")

    monkeypatch.setattr(Warehouse, "publish", publish_with_crash)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_streams_handle_out_of_order_files_and_crashes(
    spark, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=2)
    source = (
        "opportunities" if name == "stream_funnel_counts" else "opportunity_updates"
    )
    batches = [tables[source][start::3] for start in range(3)]
    data_dir = write_tables(tmp_path / "data", **{**tables, source: batches[0]})

    def run_job():
        return all_jobs()[name](
            spark, data_dir, tmp_path / "out", TriggerConfig(files_per_batch=1)
        )

    for published, batch in zip([True, False], batches[1:], strict=True):
        append_table_file(data_dir, source, batch)
        crash_at_batch(monkeypatch, 1, published)
        with pytest.raises(Exception, match="stopped on purpose"):
            run_job()
    assert_matches_sql(run_job(), name, data_dir)


@pytest.mark.parametrize(
    "name", ["merge_opportunity_updates", "incremental_funnel_refresh"]
)
def test_batch_merges_resume_and_ingest_appended_updates(
    spark, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=3)
    feed = tables["opportunity_updates"]
    data_dir = write_tables(
        tmp_path / "data", **{**tables, "opportunity_updates": feed[:300]}
    )

    def run_job():
        return all_jobs()[name](spark, data_dir, tmp_path / "out")

    crash_at_batch(monkeypatch, 3, published=False)
    with pytest.raises(SimulatedCrash):
        run_job()
    append_table_file(data_dir, "opportunity_updates", feed[300:])
    assert_matches_sql(run_job(), name, data_dir)

    last_commit = Warehouse(spark, tmp_path / "out").current
    run_job()
    assert Warehouse(spark, tmp_path / "out").current == last_commit


def test_funnel_refresh_writes_only_changed_months(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        opportunities=[
            deal("still", engaged="2025-01-05"),
            deal("moved", engaged="2025-02-05"),
        ],
        opportunity_updates=[update(1, "2025-07-01", "moved", engaged="2025-03-05")],
    )
    mart_df = changes.incremental_funnel_refresh(spark, data_dir, tmp_path / "out")
    assert sorted(column(mart_df, "engage_cohort_month")) == ["2025-01", "2025-03"]
    last_write_df = spark.read.parquet(
        str(max((tmp_path / "out" / "funnel_analysis").iterdir()))
    )
    assert sorted(column(last_write_df, "engage_cohort_month")) == [
        "2025-02",
        "2025-03",
    ]


def test_alert_fires_as_time_advances_and_late_update_retracts_it(spark, tmp_path):
    def process_updates(*updates):
        append_table_file(tmp_path, "opportunity_updates", list(updates))
        return rows(live.stream_stalled_alerts(spark, str(tmp_path), tmp_path / "out"))

    assert process_updates(update(1, "2025-07-01", engaged="2025-07-01")) == []
    assert process_updates(update(2, "2025-08-01", opportunity_id=None)) == [
        ("d", utc("2025-08-01"), "rep", date(2025, 7, 1), True)
    ]
    assert process_updates(update(3, "2025-07-20", stage="Won")) == []


def test_high_volume_deal_log_is_read_only_for_updates_up_to_first_stall(
    spark, tmp_path
):
    def process_and_track_log_reads(*updates):
        append_table_file(tmp_path, "opportunity_updates", list(updates))
        with written_plans(lambda df: " ".join(df.inputFiles())) as input_files:
            alerts_df = live.stream_stalled_alerts(
                spark, str(tmp_path), tmp_path / "out"
            )
        (alert,) = rows(alerts_df, "stalled_at", "sales_agent", "still_stalled")
        return (*alert, "/update_log/" in " ".join(input_files))

    def make_update(update_id, timestamp, **fields):
        return update(update_id, timestamp, engaged="2025-07-01", **fields)

    stalled_at = utc("2025-08-01")
    daily_updates = [make_update(day, f"2025-07-{day:02d}") for day in range(1, 21)]
    for updates, expected in [
        (
            [*daily_updates, make_update(21, "2025-08-10", sales_agent="new")],
            (stalled_at, "rep", True, False),
        ),
        (
            [make_update(22, "2025-08-20", stage="Won")],
            (stalled_at, "rep", False, False),
        ),
        (
            [make_update(23, "2025-08-05", stage="delete")],
            (stalled_at, "rep", False, False),
        ),
        (
            [make_update(24, "2025-08-01", stage="Lost")],
            (utc("2025-08-10"), "new", False, True),
        ),
    ]:
        assert process_and_track_log_reads(*updates) == expected


def test_late_updates_are_written_to_side_output_once(spark, tmp_path):
    late_update = update(2, "2025-07-01", received="2025-07-04T00:00:01")
    feed = [update(1, "2025-07-01", received="2025-07-04"), late_update, late_update]
    data_dir = write_tables(tmp_path, opportunity_updates=feed)
    activity_df = live.stream_weekly_activity(spark, data_dir, tmp_path / "out")
    assert column(activity_df, "updates") == [1] * 7
    assert column(
        Warehouse(spark, tmp_path / "out").read("late_updates"), "update_id"
    ) == [2]


def test_quality_monitor_handles_non_finite_and_extreme_values(spark, tmp_path):
    values = [float("nan"), float("inf"), 1e300, -1e300]
    feed = [
        update(n, "2025-07-01", stage="Won", value=value)
        for n, value in enumerate(values)
    ]
    report_df = live.stream_quality_monitor(
        spark, write_tables(tmp_path, opportunity_updates=feed)
    )
    assert rows(report_df, "delivered_rows", "bad_won_values", "passed") == [
        (4, 1, False)
    ]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "opportunity_updates.parquet").mkdir()
    assert rows(live.stream_current_deals(spark, str(tmp_path), tmp_path / "out")) == []
    append_table_file(tmp_path, "opportunity_updates", [update(1, "2025-07-01")])
    assert (
        live.stream_current_deals(spark, str(tmp_path), tmp_path / "out").count() == 1
    )


def test_history_rebuild_is_idempotent(spark, awkward_dir, tmp_path):
    changes.opportunity_history(spark, awkward_dir, tmp_path)
    rebuilt_df = changes.opportunity_history(spark, awkward_dir, tmp_path)
    assert_matches_sql(rebuilt_df, "opportunity_history", awkward_dir)


def test_single_update_batch_prunes_unaffected_buckets(spark, tmp_path, settings):
    settings({BUCKETS_SETTING: str(DEFAULT_BUCKETS)})
    deals = [deal(f"d{i}") for i in range(20_000)]
    data_dir = write_tables(tmp_path / "data", opportunities=deals)

    def compute_deals_won():
        return column(
            live.stream_rep_leaderboard(spark, data_dir, tmp_path / "out"), "deals_won"
        )

    def count_input_rows(df):
        return sum(pq.read_metadata(file).num_rows for file in df.inputFiles())

    assert compute_deals_won() == [20_000]
    append_table_file(
        data_dir, "opportunity_updates", [update(1, "2025-07-01", "d7", "Lost")]
    )
    with written_plans(count_input_rows) as input_row_counts:
        assert compute_deals_won() == [19_999]
    assert len(deals) / DEFAULT_BUCKETS / 2 < sum(input_row_counts) < 0.05 * len(deals)


def test_bucket_count_scales_with_export_size(spark, tmp_path, monkeypatch, settings):
    data_dir = write_tables(tmp_path / "data", opportunities=[deal()])
    (export_file,) = (tmp_path / "data" / "opportunities.parquet").iterdir()

    def merge_and_count_buckets(folder, bytes_per_bucket):
        monkeypatch.setattr(warehouse_module, "BYTES_PER_BUCKET", bytes_per_bucket)
        assert (
            changes.merge_opportunity_updates(
                spark, data_dir, tmp_path / folder
            ).count()
            == 1
        )
        return Warehouse(spark, tmp_path / folder).current.tables["deals"].buckets

    settings({BUCKETS_SETTING: "5"})
    assert merge_and_count_buckets("set", 10) == 5
    spark.conf.unset(BUCKETS_SETTING)
    assert merge_and_count_buckets("large", 10) == export_file.stat().st_size // 10
    assert merge_and_count_buckets("small", 10**6) == DEFAULT_BUCKETS


def test_updates_are_deduplicated_before_shuffle(spark, tmp_path):
    feed = [update(i, "2025-07-01") for i in range(200)] + [
        update(7, "2025-07-01")
    ] * 100
    with written_plans() as plans:
        df = live.stream_enrich_updates(
            spark, write_tables(tmp_path, opportunity_updates=feed)
        )
    assert sorted(column(df, "update_id")) == list(range(200))
    assert re.search(
        r"Aggregate\(keys?=\[update_id#\w+\], functions=\[partial_first", plans[0]
    )


def test_incremental_job_requires_exclusive_output_directory(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", opportunities=[deal()])
    marts.funnel_analysis(spark, data_dir, tmp_path / "mart")
    changes.merge_opportunity_updates(spark, data_dir, tmp_path / "merge")
    for job, folder in [
        (changes.incremental_funnel_refresh, "mart"),
        (changes.incremental_funnel_refresh, "merge"),
        (marts.funnel_analysis, "merge"),
    ]:
        with pytest.raises(PermissionError, match="belongs to"):
            job(spark, data_dir, tmp_path / folder)
