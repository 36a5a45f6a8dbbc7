"""Tests that jobs avoid unnecessary broadcasts, shuffles and materialization."""

import re
from collections import Counter
from datetime import date

import pytest

from dealwright.operators.changes import apply_updates
from dealwright.operators.differences import compare
from dealwright.operators.quarantine import screen_deals
from dealwright.plans.catalog import all_jobs
from dealwright.plans.crm import read_crm
from dealwright.plans.delivery.catalog import publish_models
from dealwright.plans.delivery.snapshots import record_scores
from dealwright.plans.loading.refresh import (
    RAW_TABLES,
    build_models,
    full_refresh,
    run_checks,
)
from dealwright.plans.marts.descriptions import MODEL_DESCRIPTIONS
from dealwright.primitives.frames import estimate_size_bytes
from dealwright.primitives.groups import MAX_GROUP_ROWS_SETTING
from dealwright.sources.csv_files import write_csv
from dealwright.sources.schemas import CORE_TABLES
from dealwright.sources.tables import read_table
from dealwright.sources.warehouse import Replace, Upsert, Warehouse
from dealwright.streaming import merging
from tests.support.compare import assert_matches_sql, assert_same_rows, column, rows
from tests.support.plans import plan_of, written_plans
from tests.support.tables import account, deal, frame, update, write_tables

BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
ALL_TABLES_LARGE = {BROADCAST_LIMIT: "-1", "spark.dealwright.minBucketedBytes": "0"}


@pytest.mark.parametrize("name", ["consolidate_accounts", "match_orphan_accounts"])
def test_name_variants_are_never_broadcast(spark, awkward_dir, name):
    with written_plans() as plans:
        plans.append(plan_of(all_jobs()[name](spark, awkward_dir)))
    assert set(re.findall(r"(\w+Join) \[variant_high", "".join(plans))) == {
        "SortMergeJoin"
    }


def test_export_is_scanned_once_for_all_scoring_dates(spark, awkward_dir):
    def count_export_scans(*months):
        with written_plans(lambda table: "".join(table.inputFiles())) as sources:
            record_scores(
                awkward_dir, Warehouse(spark), [date(2025, m, 1) for m in months]
            )
        return sum("opportunities.parquet" in files for files in sources)

    assert count_export_scans(8, 9, 10) == count_export_scans(8) == 1


def test_version_is_valid_from_arrival_until_superseded(spark):
    export_df = frame(
        spark, "opportunities", [deal("d"), deal("d"), deal("kept"), deal("early")]
    )
    updates = [
        update(1, "2025-07-01", "early"),
        update(2, "2025-07-02"),
        update(3, "2025-07-01", received="2025-07-03"),
        update(4, "2025-07-04", stage="delete"),
        update(5, "2025-07-05 23:59:59"),
        update(6, "2025-07-01", "kept", received="2025-07-06"),
    ]
    days = [date(2025, 7, day) for day in range(1, 6)]
    versions_df = apply_updates(
        export_df, frame(spark, "opportunity_updates", updates * 2), days
    )
    export_versions = [("d", None, 0, 1), ("d", None, 0, 1), ("kept", None, 0, 5)]
    assert_same_rows(
        rows(versions_df, "opportunity_id", "last_update_id", "since", "until"),
        [*export_versions, ("early", 1, 0, 5), ("d", 2, 1, 3), ("d", 5, 4, 5)],
    )


def test_catalog_views_share_enriched_deal_files(spark, awkward_dir, tmp_path):
    publish_models(read_crm(spark, awkward_dir), Warehouse(spark, tmp_path), "lean")
    views = {
        name: spark.table(f"lean.{name}")
        for name in ("enrich_deals", "stage_transitions")
    }
    assert set(views["enrich_deals"].inputFiles()) == set(
        views["stage_transitions"].inputFiles()
    )
    for name, view in views.items():
        assert_matches_sql(view, name, awkward_dir)


def shuffled_deals(table):
    """Count the shuffles of unaggregated deal rows in the table's physical plan."""

    def count_deal_shuffles(node):
        is_deal_shuffle = (
            node.nodeName() == "Exchange" and "is_closed#" in node.output().toString()
        )
        children = node.children()
        return is_deal_shuffle + sum(
            count_deal_shuffles(children.apply(n)) for n in range(children.size())
        )

    plan = table._jdf.queryExecution().executedPlan()
    return count_deal_shuffles(
        plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


def test_catalog_bucketed_joins_do_not_shuffle_deals(spark, awkward_dir, settings):
    def publish_and_read(namespace):
        all_jobs()["publish_model_catalog"](spark, awkward_dir, namespace=namespace)
        return {name: spark.table(f"{namespace}.{name}") for name in MODEL_DESCRIPTIONS}

    expected = publish_and_read("broadcast")
    settings(ALL_TABLES_LARGE)
    with written_plans(shuffled_deals) as shuffles:
        actual = publish_and_read("bucketed")
    assert set(shuffles) == {0}
    for name, model in actual.items():
        assert model.dtypes == expected[name].dtypes
        assert_same_rows(rows(model), rows(expected[name]))
    assert not spark.catalog.listTables(pattern="dealwright_buckets_*")
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_closed_deals_of_skewed_account_are_spread_across_buckets(
    spark, settings, tmp_path
):
    deals = [deal(f"d{n}", "Won", account="busy") for n in range(1000)]
    data_dir = write_tables(
        tmp_path, opportunities=deals, accounts=[account("busy")] * 2
    )
    settings({**ALL_TABLES_LARGE, MAX_GROUP_ROWS_SETTING: "100"})
    crm = read_crm(spark, data_dir)
    joined_df = crm.dimensions.buckets["account"].attach(
        crm.deals.drop("opportunity_id"), crm.dimensions.accounts
    )
    partition_sizes = Counter(
        column(joined_df.selectExpr("spark_partition_id() AS task"), "task")
    )
    assert (partition_sizes.total(), shuffled_deals(joined_df)) == (2000, 0)
    assert (
        max(partition_sizes.values())
        < 2 * 2000 / crm.dimensions.buckets["account"].count
    )


def test_unpivoted_values_are_shuffled_only_for_hot_keys(spark, settings, capsys):
    old_df = spark.range(60).selectExpr(
        "greatest(id, 50) AS name", "id AS size", "1 AS same"
    )
    new_df = old_df.selectExpr("name", "size + 1 AS size", "same")
    cells_df = compare(old_df, new_df, ["name"]).cells
    cells_df.explain()
    assert not re.search(r"Exchange .*column_name", capsys.readouterr().out)
    assert len(rows(cells_df)) == 20
    settings({MAX_GROUP_ROWS_SETTING: "50"})
    assert_same_rows(rows(compare(old_df, new_df, ["name"]).cells), rows(cells_df))


def test_broadcast_joins_run_after_shuffle_join(spark, sample_dir, settings):
    settings(
        {
            BROADCAST_LIMIT: str(
                estimate_size_bytes(read_crm(spark, sample_dir).dimensions.teams)
            )
        }
    )
    with written_plans() as plans:
        read_crm(spark, sample_dir).joined_once(all_columns=True)
    joins_top_down = re.findall(r"(\w+)Join ", plans[0])
    assert joins_top_down == ["BroadcastHash", "BroadcastHash", "SortMerge"]


def test_join_spreads_skewed_account_across_partitions(spark, settings, tmp_path):
    names = ["busy", "busy", None, "unlisted"]
    deals = [deal(f"d{n}", account=names[n % 4]) for n in range(1000)] + [
        deal(account="quiet")
    ]
    accounts = [account("busy"), account("busy", employees=5000), account("quiet")]
    data_dir = write_tables(tmp_path, opportunities=deals, accounts=accounts)
    settings({BROADCAST_LIMIT: "-1", MAX_GROUP_ROWS_SETTING: "100"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    transitions_df = all_jobs()["stage_transitions"](spark, data_dir)
    partition_sizes = Counter(
        column(transitions_df.selectExpr("spark_partition_id() AS task"), "task")
    )
    assert max(partition_sizes.values()) < 300
    assert_matches_sql(transitions_df, "stage_transitions", data_dir)


def count_closed_deals_with_value(column_name, job):
    """Count closed deals with a non-null ``column_name`` in each enriched table the job writes."""

    def count_non_null(table):
        is_enriched = {"is_closed", "sector"} <= set(table.columns)
        return (
            [table.filter(f"is_closed AND {column_name} IS NOT NULL").count()]
            if is_enriched
            else []
        )

    with written_plans(count_non_null) as counts:
        job()
    return sum(counts, [])


@pytest.mark.parametrize(
    "name", ["reconcile_marts", "build_marts", "export_dashboard_extracts"]
)
def test_marts_do_not_materialize_closed_deal_ids(spark, awkward_dir, settings, name):
    settings({BROADCAST_LIMIT: "-1"})
    job = all_jobs()[name]
    assert count_closed_deals_with_value(
        "opportunity_id", lambda: job(spark, awkward_dir)
    ) == [0]


def test_quality_checks_do_not_materialize_closed_deal_accounts(
    spark, awkward_dir, settings
):
    settings({BROADCAST_LIMIT: "-1"})
    job = all_jobs()["quality_report"]
    assert count_closed_deals_with_value(
        "account", lambda: job(spark, awkward_dir)
    ) == [0]


def test_conflict_screening_uses_broadcast_anti_join(spark, settings):
    settings({BROADCAST_LIMIT: "-1"})
    raw_deals = [
        deal("a"),
        deal("a"),
        deal("b"),
        deal("b", value=1.0),
        deal(None),
        deal(None, value=1.0),
    ]
    screened_df = screen_deals(frame(spark, "opportunities", raw_deals))
    assert re.search(r"BroadcastHashJoin .*LeftAnti", plan_of(screened_df))
    verdicts = Counter(column(screened_df, "verdict"))
    assert verdicts == {"bad_dates": 1, "conflicting_id": 2, "no_id": 2}


def test_refresh_does_not_materialize_closed_deal_ids(
    spark, awkward_dir, settings, tmp_path
):
    raw_tables = {
        table: Replace(read_table(spark, awkward_dir, table)) for table in CORE_TABLES
    }
    Warehouse(spark, tmp_path / "raw").commit(raw_tables)
    settings({BROADCAST_LIMIT: "-1"})
    assert count_closed_deals_with_value(
        "opportunity_id", lambda: build_models(spark, tmp_path)
    ) == [0]


def test_refresh_reuses_joined_deals_for_quality_checks(
    spark, awkward_dir, settings, tmp_path
):
    for table in RAW_TABLES:
        write_csv(read_table(spark, awkward_dir, table), f"{tmp_path}/{table}.csv")
    settings(ALL_TABLES_LARGE)
    with written_plans(shuffled_deals) as shuffles:
        assert len(rows(full_refresh(spark, tmp_path, tmp_path / "out"))) == 19
    assert set(shuffles) == {0}
    report = rows(Warehouse(spark, tmp_path / "out" / "marts").read("quality_report"))
    assert_same_rows(report, rows(run_checks(spark, tmp_path / "out")))
    assert (
        spark.table("enrich_deals").count() > spark.table("clean_opportunities").count()
    )


def test_read_after_upsert_does_not_shuffle_unchanged_rows(spark, settings):
    settings({BROADCAST_LIMIT: "-1"})
    warehouse = Warehouse(spark)
    ids_df = spark.range(300).selectExpr("nullif(id, 0) AS id")
    changed_df = ids_df.filter("id IS NULL OR id < 10").selectExpr("id", "2 AS version")
    warehouse.commit({"t": Replace(ids_df.selectExpr("id", "1 AS version"), ["id"])})
    warehouse.commit({"t": Upsert(changed_df, ["id"])})
    assert re.search(r"BroadcastHashJoin .*LeftAnti", plan_of(warehouse.read("t")))
    assert_same_rows(
        rows(warehouse.read("t")), [(n or None, 1 + (n < 10)) for n in range(300)]
    )


def test_incoming_updates_are_computed_once_for_deals_and_totals(spark):
    warehouse = Warehouse(spark)
    totals = merging.REP_TOTALS
    merging.initialize_from_export(
        warehouse, frame(spark, "opportunities", [deal()]), totals
    )
    for update_id in (1, 2):
        batch_df = frame(
            spark, "opportunity_updates", [update(update_id, "2025-07-01")]
        )
        changes = merging.merge_and_correct(warehouse, batch_df, totals)
        assert "Join" not in plan_of(changes["deals"].rows)
        warehouse.commit(changes)
    assert column(warehouse.read("deals"), "update_id") == [2]


def test_skewed_market_adds_no_shuffle_for_other_markets(
    spark, settings, tmp_path, capsys
):
    deals = [
        deal(
            f"d{n}", "Engaging", sales_agent=f"r{n % 3}", account=f"a{max(n, 60) // 2}"
        )
        for n in range(80)
    ]
    data_dir = write_tables(tmp_path, opportunities=deals)
    settings({MAX_GROUP_ROWS_SETTING: "30"})
    contested_df = all_jobs()["contested_deals"](spark, data_dir)
    contested_df.explain()
    first_branch = capsys.readouterr().out.split("FileScan")[0]
    assert first_branch.count("Exchange ") == 1
    assert_matches_sql(contested_df, "contested_deals", data_dir)
