"""Deterministic sampling, seeded from the data so retries and row order don't affect results."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealwright.functions.expressions import alias_columns
from dealwright.operators.reps import REP_KEYS
from dealwright.primitives.frames import (
    join_null_safe,
    exclude_duplicated_keys,
    repartition_by_keys,
)
from dealwright.primitives.groups import Groups
from dealwright.sources.scratch import materialize

# Resample each rep's deal values in chunks of about this size to spread skewed reps across tasks.
_VALUES_PER_CHUNK = 2_000


def audit_sample(
    enriched: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_stratum`` closed deals per office, series and outcome, with their weights.

    Deals with a duplicated ID are excluded. Spark keeps only the lowest hashes per stratum within
    each task, so few rows are shuffled regardless of stratum size.
    """
    stratum_keys = ("regional_office", "product_series", "is_won")
    columns = ("opportunity_id", *stratum_keys, "sales_agent", "close_value")
    candidates = materialize(
        exclude_duplicated_keys(
            enriched.select(*columns, "is_closed"), "opportunity_id"
        ).where("is_closed")
    )
    id_hash = F.expr(f"xxhash64({seed}, opportunity_id)")
    stratum_window = Window.partitionBy(*stratum_keys).orderBy(
        id_hash, "opportunity_id"
    )
    ranked = candidates.withColumn("place", F.row_number().over(stratum_window))
    stratum_sizes = candidates.groupBy(*stratum_keys).agg(
        *alias_columns(stratum_deals="count(*)")
    )
    return join_null_safe(
        ranked.where(f"place <= {per_stratum}"), stratum_sizes, stratum_keys
    ).selectExpr(
        *columns,
        "stratum_deals",
        f"stratum_deals / least(stratum_deals, {per_stratum}) AS weight",
    )


def rep_rank_intervals(
    enriched: DataFrame, resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Rank reps by revenue within each office, with bootstrapped 5th and 95th percentile ranks.

    Uses the Poisson bootstrap: each resample weights every won deal by a Poisson(1) draw, which
    tasks can generate independently.
    """
    # Deals that were not won count as 0, which keeps reps without a win in the ranking.
    won_cents = alias_columns(cents="if(is_won, bigint(close_value * 100), 0)")
    value_counts = materialize(
        enriched.groupBy(*REP_KEYS, *won_cents).agg(*alias_columns(deals="count(*)"))
    )
    reps = materialize(
        value_counts.groupBy(*REP_KEYS)
        .agg(
            *alias_columns(
                total_revenue="double(sum(CAST(cents AS DECIMAL(12, 0)) * deals) * 0.01)",
                lots=f"count(*) DIV {_VALUES_PER_CHUNK} + 1",
            )
        )
        .withColumn("rep", F.monotonically_increasing_id())
    )
    office_groups = Groups.of(reps, "regional_office")
    revenues = _bootstrap_revenues(
        join_null_safe(value_counts, reps, REP_KEYS), resamples, seed
    )
    ranks = office_groups.split_by(revenues, "resample").rank(revenues, rank="revenue")
    tail_index = math.ceil(resamples / 20)
    intervals = (
        ranks.groupBy("rep")
        .agg(*alias_columns(ranks="sort_array(collect_list(rank))"))
        .selectExpr(
            "rep",
            f"element_at(ranks, {tail_index}) AS best_rank",
            f"element_at(ranks, -{tail_index}) AS worst_rank",
        )
    )
    return (
        office_groups.rank(reps, rank_in_region="total_revenue")
        .join(intervals, "rep")
        .drop("rep", "lots")
    )


def _bootstrap_revenues(
    value_counts: DataFrame, resamples: int, seed: int
) -> DataFrame:
    """Compute revenue in cents per rep and resample from each rep's deal counts by value."""

    # Sampling in NumPy is far cheaper than generating a Spark row per deal and resample.
    @F.pandas_udf("array<bigint>")
    def resample_chunks(
        seeds: pd.Series, cents: pd.Series, deal_counts: pd.Series
    ) -> pd.Series:
        return pd.Series(
            np.random.default_rng(chunk_seed).poisson(counts, (resamples, len(counts)))
            @ amounts
            for chunk_seed, amounts, counts in zip(
                seeds, cents, deal_counts, strict=True
            )
        )

    chunk_hash = f"xxhash64({seed}, to_json(struct({', '.join(REP_KEYS)})), pmod(xxhash64(cents), lots))"
    chunks = (
        repartition_by_keys(
            value_counts.withColumn(
                "lot", F.expr(f"shiftrightunsigned({chunk_hash}, 1)")
            ),
            "lot",
        )
        .groupBy("rep", "regional_office", "lot")
        .agg(*alias_columns(content="sort_array(collect_list(struct(cents, deals)))"))
    )
    totals = F.posexplode(resample_chunks("lot", "content.cents", "content.deals"))
    return (
        chunks.select("rep", "regional_office", totals.alias("resample", "revenue"))
        .groupBy("rep", "regional_office", "resample")
        .agg(*alias_columns(revenue="sum(revenue)"))
    )
