"""Quota attainment per rep, and Monte Carlo estimates of quota coverage by open deals."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions import dates, measures
from dealwright.functions.expressions import to_sql_literal, alias_columns
from dealwright.functions.numbers import to_money, percent, ratio
from dealwright.functions.text import trim_unicode_spaces
from dealwright.operators.open_deals import OPEN_AMOUNT, WIN_PER_MILLE
from dealwright.primitives.frames import attach, repartition_by_keys
from dealwright.primitives.groups import Groups
from dealwright.sources.scratch import materialize

_REP_QUARTER_KEYS = ["sales_agent", "quarter"]

# Approximate number of deal groups (same rep, amount and win rate) simulated per chunk. Chunking
# spreads a rep with many groups across tasks.
_DEAL_GROUPS_PER_CHUNK = 500


def clean_quotas(raw: DataFrame) -> DataFrame:
    """Return the latest quota per non-null rep and valid quarter, even if its amount is null."""
    return (
        raw.filter(
            F.col("sales_agent").isNotNull()
            & F.col("quarter").rlike(r"\A[0-9]{4}-Q[1-4]\z")
        )
        .groupBy(trim_unicode_spaces("sales_agent").alias("sales_agent"), "quarter")
        .agg(*alias_columns(quota="max_by(quota, quota_id)"))
        .withColumn("quota", to_money("quota"))
    )


def quota_attainment(
    deals: DataFrame, quotas: DataFrame, rep_mart: DataFrame
) -> DataFrame:
    """Compute attainment for each rep and quarter with a quota or a win, ranked within the quarter.

    Attainment is null unless the quota is positive. Each row also includes the rep's best
    territory-adjusted rank.
    """
    wins = (
        deals.filter("is_won AND sales_agent IS NOT NULL AND close_date IS NOT NULL")
        .groupBy("sales_agent", dates.quarter_index("close_date").alias("quarter"))
        .agg(*alias_columns(won_deals=measures.DEALS, revenue="sum(close_value)"))
        .withColumn("quarter", dates.format_quarter_index("quarter"))
    )
    attainment = materialize(
        quotas.join(wins, _REP_QUARTER_KEYS, "full").select(
            *_REP_QUARTER_KEYS,
            "quota",
            *alias_columns(
                won_deals="coalesce(won_deals, 0)",
                revenue="double(coalesce(revenue, 0))",
                attainment_pct=percent(
                    "coalesce(revenue, 0)", "if(quota > 0, quota, NULL)"
                ),
            ),
        )
    )
    best_ranks = rep_mart.groupBy("sales_agent").agg(
        *alias_columns(global_rank_normalized="min(global_rank_normalized)")
    )
    return (
        Groups.of(attainment, "quarter")
        .rank(attainment, attainment_rank="attainment_pct")
        .withColumn("attainment_rank", F.expr("if(quota > 0, attainment_rank, NULL)"))
        .transform(attach, best_ranks, "sales_agent")
    )


def quota_cover_probability(
    scored: DataFrame, quotas: DataFrame, quarter: str, num_trials: int = 8192
) -> DataFrame:
    """Estimate the probability that open deals cover the quota, for reps with a positive quota.

    Each row of ``score_open_deals`` is won independently at its segment's win rate. The simulation
    runs ``num_trials`` trials, seeded from the data; 8,192 keep the standard error below 0.006.
    """
    quarter_quotas = quotas.filter(
        f"quarter = {to_sql_literal(quarter)} AND quota > 0"
    ).drop("quarter")
    deal_groups = materialize(
        scored.groupBy(
            "sales_agent", *alias_columns(amount=OPEN_AMOUNT, per_mille=WIN_PER_MILLE)
        )
        .agg(*alias_columns(deals=measures.DEALS))
        .join(quarter_quotas, "sales_agent")
    )
    open_totals = deal_groups.groupBy("sales_agent").agg(
        *alias_columns(
            open_deals="sum(deals)",
            open_amount="sum(amount * deals)",
            lots=f"ceil(count(*) / {_DEAL_GROUPS_PER_CHUNK})",
        )
    )
    success_counts = _count_trials_meeting_quota(
        attach(deal_groups, open_totals, "sales_agent"), num_trials
    )
    return (
        quarter_quotas.join(open_totals, "sales_agent", "left")
        .join(success_counts, "sales_agent", "left")
        .select(
            "sales_agent",
            "quota",
            *alias_columns(
                open_deals="coalesce(open_deals, 0)",
                open_amount="double(coalesce(open_amount, 0))",
                coverage=ratio("coalesce(open_amount, 0)", "quota"),
                cover_probability=f"coalesce(covering, 0) / {num_trials}",
            ),
        )
    )


def _count_trials_meeting_quota(deal_groups: DataFrame, num_trials: int) -> DataFrame:
    """Count the trials that meet each rep's quota. Only multi-chunk reps need another shuffle."""

    def simulate_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, np.ndarray]]:
        for chunk in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            cents, per_mille, deal_counts = np.array(
                [list(group.values()) for group in chunk["content"]]
            ).T
            rng = np.random.default_rng(chunk["seed"])
            wins = rng.binomial(
                deal_counts[:, None],
                per_mille[:, None] / 1000,
                (len(deal_counts), num_trials),
            )
            yield chunk, cents @ wins

    def count_successful_trials(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            counts = [
                int((totals >= chunk["target"]).sum())
                for chunk, totals in simulate_chunks([batch])
            ]
            yield batch.select(["sales_agent"]).append_column(
                "covering", pa.array(counts)
            )

    def emit_trial_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, totals in simulate_chunks(batches):
            columns = [[chunk["sales_agent"]], [chunk["target"]], [totals]]
            yield pa.record_batch(columns, ["sales_agent", "target", "totals"])

    seed_expr = "xxhash64(sales_agent, pmod(xxhash64(amount, per_mille), lots))"
    content_expr = (
        "sort_array(collect_list(struct(bigint(amount * 100), per_mille, deals)))"
    )
    chunks = (
        repartition_by_keys(
            deal_groups.withColumn(
                "seed", F.expr(f"shiftrightunsigned({seed_expr}, 1)")
            ),
            "seed",
        )
        .groupBy(
            "seed", "sales_agent", "lots", *alias_columns(target="bigint(quota * 100)")
        )
        .agg(*alias_columns(content=content_expr))
    )
    single_chunk_counts = chunks.filter("lots = 1").mapInArrow(
        count_successful_trials, "sales_agent string, covering long"
    )
    multi_chunk_counts = (
        chunks.filter("lots > 1")
        .mapInArrow(
            emit_trial_totals, "sales_agent string, target long, totals array<long>"
        )
        .select("sales_agent", "target", F.posexplode("totals").alias("trial", "cents"))
        .groupBy("sales_agent", "target", "trial")
        .agg(*alias_columns(cents="sum(cents)"))
        .groupBy("sales_agent")
        .agg(*alias_columns(covering="count_if(cents >= target)"))
    )
    return single_chunk_counts.union(multi_chunk_counts)
