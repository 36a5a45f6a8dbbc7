"""Helpers for inspecting Spark physical plans, including those that write materialized tables."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def plan_of(frame):
    """Return the DataFrame's physical plan as a string."""
    return frame._jdf.queryExecution().sparkPlan().toString()


def find_unscalable_operators(plans):
    """Return the cross join, nested loop join and row-at-a-time UDF operators in the plans."""
    return [
        operator
        for operator in UNSCALABLE_OPERATORS
        if any(operator in plan for plan in plans)
    ]


@contextmanager
def written_plans(describe=plan_of):
    """Capture ``describe(df)`` for each Parquet write in the context, by default its plan."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(describe(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans
