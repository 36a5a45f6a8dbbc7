"""Descriptions of the ten models and their less obvious columns, for catalogs and documentation."""

MODEL_DESCRIPTIONS = {
    "clean_opportunities": "Deals that have an id, with trimmed names, cents and outcome flags.",
    "clean_accounts": "Named buying firms with their size and revenue tiers.",
    "clean_sales_teams": "Named reps with their managers and offices.",
    "clean_products": "Named products with their series and list prices.",
    "enrich_deals": "Every deal with its team, account and product, its age and its cohort months.",
    "stage_transitions": "The funnel stages that each deal has passed, and its age at closing.",
    "funnel_analysis": "Conversion, velocity and leaks per month, size tier, series and office.",
    "rep_performance": "Each rep's results and ranks, before and after allowing for territory.",
    "deal_scoring": "Every open deal, scored and tiered Hot, Warm or Cold.",
    "cohort_analysis": "Results and maturity per cohort month, segment and rep tenure.",
}

# A column name has the same meaning in every model that contains it.
COLUMN_DESCRIPTIONS = {
    "opportunity_id": "The deal's code as exported; it is not trimmed and may repeat.",
    "close_value": "Dollars won, or the estimate of an open deal; 0 if missing.",
    "is_closed": "Whether the raw stage is exactly Won or Lost.",
    "is_won": "Whether the raw stage is exactly Won.",
    "days_to_close": "Days from engagement to closing; null while the deal is open.",
    "stage_order": "Prospecting 1, Engaging 2, closed 3, any other stage 0.",
    "account_size_tier": "SMB below 100 employees, Mid-Market below 1,000, otherwise Enterprise.",
    "revenue_tier": "Small below $10 million, Medium up to $100 million, otherwise Large.",
    "open_deal_age_days": "Days from an open deal's engagement to the day of the build.",
    "is_stalled": "Whether the deal is open and more than 30 days old.",
    "engage_cohort_month": "The month in which talks began, written like 2024-03.",
    "close_cohort_month": "The month in which the deal was won; null for all other deals.",
    "deal_age_bucket": "The band of a closed deal's days to close.",
    "overall_win_rate_pct": "Won deals among all deals of the group, open ones included.",
    "biggest_leak_stage": "The step that more deals have not taken; the later one on a tie.",
    "tenure_bucket": "The band of years since the rep's first deal.",
    "win_rate_pct": "Won deals among closed deals.",
    "avg_territory_account_revenue": "The territory: mean account revenue over the rep's deals.",
    "territory_quality_index": "The rep's territory over the mean territory of their office.",
    "territory_adjusted_revenue": "Revenue times the firm's mean territory over the office's.",
    "rank_in_region": "Rank by revenue within the office.",
    "global_rank_raw": "Rank by revenue in the firm.",
    "global_rank_normalized": "Rank by territory-adjusted revenue in the firm.",
    "segment_win_rate_pct": "Win rate of closed deals of the same series and size tier, or 0.",
    "deal_score": "Stage, recency, account and history scores, weighted 35, 30, 20 and 15 percent.",
    "deal_tier": "Hot from a score of 70, Warm from 45, otherwise Cold.",
    "cohort_closure_rate_pct": "Closed deals among all; while low, the other figures may move.",
    "rolling_3m_win_rate_pct": "Mean win rate of this row and two earlier ones of its segment.",
}
