"""Tests that Python workers receive all rows in batches of bounded size."""

import pyarrow as pa
import pytest

from dealwright.llm.workers import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    SCAN_ROWS_SETTING,
    lean,
    limit_scan_batches,
)
from tests.support.compare import rows

TEXTS, TEXT_BYTES = 300, 2**16


@pytest.mark.parametrize("own_limit", [None, 2**20])
def test_batch_size_respects_session_limit_or_default(spark, settings, own_limit):
    settings({BATCH_BYTES_SETTING: own_limit or 1})
    if own_limit is None:
        spark.conf.unset(BATCH_BYTES_SETTING)

    @lean
    def count_batch_rows(batches):
        for batch in batches:
            yield pa.record_batch({"texts": [len(batch)]})

    texts_df = spark.range(TEXTS, numPartitions=1).selectExpr(
        f"lpad(id, {TEXT_BYTES}) AS text"
    )
    row_counts = [
        count for (count,) in rows(texts_df.mapInArrow(count_batch_rows, "texts long"))
    ]
    assert sum(row_counts) == TEXTS
    assert max(row_counts) == pytest.approx(
        (own_limit or BATCH_BYTES) / TEXT_BYTES, abs=1
    )


def test_configured_scan_batch_size_is_not_overridden(spark, settings):
    settings({SCAN_ROWS_SETTING: 1000})
    limit_scan_batches(spark)
    assert spark.conf.get(SCAN_ROWS_SETTING) == "1000"
