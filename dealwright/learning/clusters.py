"""K-means account segmentation on headcount, revenue and founding year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions import rules
from dealwright.functions.expressions import to_sql_literal, to_sql_list, alias_columns
from dealwright.primitives.frames import exclude_duplicated_keys
from dealwright.sources.scratch import materialize

_FEATURE_COLUMNS = ("size", "wealth", "founded")

Centroids = list[tuple[float, ...]]


def account_segments(
    accounts: DataFrame, num_segments: int = 4, tolerance: float = 0.01
) -> DataFrame:
    """Assign a ``segment`` to each account with a unique key and complete features.

    Segments are numbered from 1 by ascending headcount. Clusters are initialized from the size
    tiers, which MLlib's k-means does not support, so they are always at least as compact as the
    tiers. Iteration stops once the fraction of accounts closer to another segment's centroid than
    to their own is at most ``tolerance``.
    """
    if num_segments < len(rules.SIZE_TIERS):
        raise ValueError("There must be at least as many segments as size tiers")
    points = _standardise_features(accounts)
    tier_sql = (
        f"array_position(array({to_sql_list(rules.SIZE_TIERS)}), account_size_tier)"
    )
    cluster_sql, (means, _) = tier_sql, _compute_cluster_stats(
        points, tier_sql, tier_sql
    )
    while means:
        centroids = _add_farthest_centroids(points, list(means.values()), num_segments)
        nearest_sql = f"array_position({_squared_distances_sql(centroids)}, array_min({_squared_distances_sql(centroids)}))"
        new_means, reassigned_fraction = _compute_cluster_stats(
            points, nearest_sql, cluster_sql
        )
        if len(centroids) == len(means) and reassigned_fraction <= tolerance:
            break
        cluster_sql, means = nearest_sql, new_means
    clusters_by_size = sorted(means, key=means.get) or [0]
    segment_sql = (
        f"int(array_position(array({to_sql_list(clusters_by_size)}), {cluster_sql}))"
    )
    return points.select(
        "account", "account_size_tier", *alias_columns(segment=segment_sql)
    )


def _standardise_features(accounts: DataFrame) -> DataFrame:
    raw_features = accounts.select(
        "account", "account_size_tier", "employees", "revenue", "year_established"
    )
    points = materialize(
        exclude_duplicated_keys(raw_features, "account")
        .filter("employees > 0 AND revenue > 0 AND year_established IS NOT NULL")
        .select(
            "account",
            "account_size_tier",
            *alias_columns(
                size="ln(employees)",
                wealth=F.ln(rules.normalize_revenue()),
                founded="double(year_established)",
            ),
        )
    )
    feature_stats = points.selectExpr(
        *(
            f"if(min({x}) < max({x}), array(avg({x}), stddev_pop({x})), NULL)"
            for x in _FEATURE_COLUMNS
        )
    ).first()
    scaled_features = {
        feature: (
            f"({feature} - {to_sql_literal(stats[0])}) / {to_sql_literal(stats[1])}"
            if stats
            else "0D"
        )
        for feature, stats in zip(_FEATURE_COLUMNS, feature_stats, strict=True)
    }
    return points.select(
        "account", "account_size_tier", *alias_columns(**scaled_features)
    )


def _compute_cluster_stats(
    points: DataFrame, cluster_sql: str, prev_cluster_sql: str
) -> tuple[dict[int, tuple], float]:
    """Return each cluster's mean and the fraction of points whose cluster assignment changed."""
    rows = (
        points.groupBy(*alias_columns(cluster=cluster_sql))
        .agg(
            *alias_columns(
                mean=f"array({', '.join(f'avg({feature})' for feature in _FEATURE_COLUMNS)})",
                points="count(*)",
                moved=f"count_if({cluster_sql} != {prev_cluster_sql})",
            )
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in rows) / max(
        sum(row.points for row in rows), 1
    )
    return {row.cluster: tuple(row.mean) for row in sorted(rows)}, reassigned_fraction


def _add_farthest_centroids(
    points: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Repeatedly add the point farthest from its nearest centroid, up to ``k`` centroids."""
    while len(centroids) < k:
        farthest_sql = f"max(array(array_min({_squared_distances_sql(centroids)}), {', '.join(_FEATURE_COLUMNS)}))"
        squared_distance, *point = points.selectExpr(farthest_sql).first()[0]
        if squared_distance < 1e-24:
            break
        centroids = [*centroids, tuple(point)]
    return centroids


def _squared_distances_sql(centroids: Centroids) -> str:
    """Build SQL for the array of squared distances from a point to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow({feature} - {to_sql_literal(x)}, 2)"
            for feature, x in zip(_FEATURE_COLUMNS, centroid, strict=True)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distance_exprs)})"
