"""Tests for catalog publishing, CSV extracts, build diffs and score snapshot history."""

import csv
from collections import Counter, defaultdict
from datetime import date

import pytest

from dealwright.functions.dates import month_ends
from dealwright.plans.delivery import extracts, jobs, snapshots
from dealwright.plans.expected import build_expected_sql, inline_dependencies
from dealwright.plans.marts.models import MARTS
from dealwright.primitives.frames import create_literal_df
from dealwright.settings import EXPORT_DATE, FEED_END
from dealwright.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, rows, run_sql


def expected_model_rows(name, data_dir, as_of, apply_updates=True, received_by=None):
    """Return a model's reference SQL rows as dicts, as of a date and optionally with updates."""
    swap = (
        "-- Swaps: opportunities=merge_opportunity_updates\n" if apply_updates else ""
    )
    sql = inline_dependencies(f"-- Uses: {name}\n{swap}SELECT * FROM {name}\n")
    sql = sql.replace(f"DATE '{EXPORT_DATE}'", f"DATE '{as_of}'")
    if received_by:
        predicate = (
            f"make_timestamp(epoch_us(received_at))::DATE <= DATE '{received_by}'"
        )
        received_cte = f"known AS (FROM opportunity_updates WHERE {predicate})"
        sql = f"WITH {received_cte}, opportunity_updates AS (FROM known) FROM ({sql})"
    columns, records = run_sql(sql, data_dir)
    return [dict(zip(columns, row, strict=True)) for row in records]


def test_new_session_reads_latest_build_from_catalog(spark, awkward_dir, tmp_path):
    report = rows(jobs.publish_model_catalog(spark, awkward_dir, tmp_path, "sales"))
    assert len({row[5] for row in report}) == 10
    for (
        model,
        kind,
        row_count,
        column_count,
        stalled_count,
        _,
        described_columns,
    ) in report:
        expected = expected_model_rows(model, awkward_dir, FEED_END)
        assert kind == ("table" if model in MARTS else "view")
        assert (row_count, column_count) == (len(expected), len(expected[0]))
        has_flag = "is_stalled" in expected[0]
        assert stalled_count == (
            sum(row["is_stalled"] for row in expected) if has_flag else None
        )
        assert ("deal_score" in described_columns.split(",")) == (
            model == "deal_scoring"
        )
    scores_df = spark.newSession().sql("SELECT * FROM sales.deal_scoring")
    expected = expected_model_rows("deal_scoring", awkward_dir, FEED_END)
    assert_same_rows(rows(scores_df), [tuple(row.values()) for row in expected])


def test_extracts_match_marts_and_reject_existing_output(spark, awkward_dir, tmp_path):
    manifest = rows(jobs.export_dashboard_extracts(spark, awkward_dir, tmp_path))
    assert len(manifest) == 75
    marts = {name: run_sql(build_expected_sql(name), awkward_dir) for name in MARTS}
    for mart, name, ordinal, row_count, null_count, total_length, total in manifest:
        columns, expected = marts[mart]
        values = [row[ordinal - 1] for row in expected if row[ordinal - 1] is not None]
        assert (name, row_count, null_count) == (
            columns[ordinal - 1],
            len(expected),
            len(expected) - len(values),
        )
        assert total_length == (
            sum(map(len, values)) if isinstance(values[0], str) else None
        )
        is_numeric = not isinstance(values[0], str | date)
        assert total == (pytest.approx(float(sum(values))) if is_numeric else None)
    with pytest.raises(FileExistsError, match="deal_scoring"):
        extracts.write_extracts(spark, {"deal_scoring": spark.range(1)}, str(tmp_path))


def test_extracts_preserve_strings_and_avoid_scientific_notation(spark, tmp_path):
    values = [
        ('a,"b"\r\n\\', 1.25e7),
        ("", -1.2345678905e9),
        (None, 1e-5),
        (" é ", None),
    ]
    df = create_literal_df(spark, values, "note string, amount double").coalesce(1)
    extracts.write_extracts(spark, {"notes": df}, str(tmp_path))
    (path,) = (tmp_path / "notes").glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file, quoting=csv.QUOTE_NOTNULL)) == [
            ["note", "amount"],
            ['a,"b"\r\n\\', "12500000"],
            ["", "-1234567890.5"],
            [None, "0.00001"],
            [" é ", None],
        ]


def test_build_diff_matches_brute_force_comparison(spark, awkward_dir, tmp_path):
    expected = []
    for name, mart in MARTS.items():
        old, new = defaultdict(list), defaultdict(list)
        for apply_updates, build in enumerate([old, new]):
            for row in expected_model_rows(name, awkward_dir, FEED_END, apply_updates):
                build[tuple(row.pop(key_column) for key_column in mart.key)].append(row)
        common_keys = old.keys() & new.keys()
        for column in row:
            changed_count = sum(
                Counter(r[column] for r in old[key])
                != Counter(r[column] for r in new[key])
                for key in common_keys
            )
            key_counts = (
                len(new) - len(common_keys),
                len(old) - len(common_keys),
                len(common_keys),
            )
            expected.append((name, column, *key_counts, changed_count))
    assert_same_rows(
        rows(jobs.diff_mart_builds(spark, awkward_dir, tmp_path)), expected
    )
    unmatched_count = sum(
        {mart: added + removed for mart, _, added, removed, *_ in expected}.values()
    )
    assert (
        Warehouse(spark, tmp_path).read("added_or_removed_keys").count()
        == unmatched_count
    )


def test_score_history_backfills_and_is_idempotent(spark, awkward_dir, tmp_path):
    expected, previous_state = [], {}
    for day in month_ends(EXPORT_DATE, FEED_END):
        rows_by_deal, state = defaultdict(list), {}
        for row in expected_model_rows(
            "deal_scoring", awkward_dir, day, received_by=day
        ):
            rows_by_deal[row["opportunity_id"]].append(row)
        for deal_id, deal_rows in rows_by_deal.items():
            score, tier = max(
                (row["deal_score"], row["deal_tier"]) for row in deal_rows
            )
            previous_tier, cold_streak = previous_state.get(deal_id, (None, 0))
            state[deal_id] = tier, cold_streak + 1 if tier == "Cold" else 0
            stalled = any(row["is_stalled"] for row in deal_rows)
            expected.append(
                (day, deal_id, score, tier, stalled, previous_tier, state[deal_id][1])
            )
        previous_state = state
    jobs.score_snapshot_history(spark, awkward_dir, tmp_path, date(2025, 8, 31))
    warehouse = Warehouse(spark, tmp_path, owner="score_snapshot_history")
    snapshots.record_scores(awkward_dir, warehouse, [date(2025, 7, 31)])
    assert_same_rows(
        rows(jobs.score_snapshot_history(spark, awkward_dir, tmp_path)), expected
    )
    assert len({row[0] for row in expected}) == 7
