"""Test corpus jobs for JVM-only execution, where guaranteed, and tolerance of executor loss."""

from threading import Timer

import pytest

from dealwright.llm import jobs
from dealwright.llm.__main__ import main
from tests.support.compare import assert_same_rows, rows
from tests.support.plans import plan_of, find_unscalable_operators, written_plans
from tests.test_lost_executors import lose_executor


@pytest.mark.parametrize(
    "job",
    [
        jobs.document_shards,
        jobs.secret_findings,
        jobs.license_findings,
        jobs.url_verdicts,
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, sample_dir, job):
    with written_plans() as plans:
        plans.append(plan_of(job(spark, sample_dir)))
    assert not find_unscalable_operators(plans)
    assert not [
        plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Pandas")
        if keyword in plan
    ]


@pytest.mark.parametrize("job", [jobs.packed_pieces, jobs.near_duplicate_documents])
def test_executor_loss_does_not_change_results(spark, sample_dir, tmp_path, job):
    main([job.__name__, sample_dir, str(tmp_path / "report")])
    failure_timers = [
        Timer(seconds, lose_executor, [spark]) for seconds in (1.0, 2.0, 3.0)
    ]
    for timer in failure_timers:
        timer.start()
    result = job(spark, sample_dir)
    initial_rows = rows(result)
    for timer in failure_timers:
        timer.join()
    lose_executor(spark)
    for actual in (initial_rows, rows(result)):
        assert_same_rows(actual, rows(spark.read.parquet(str(tmp_path / "report"))))
