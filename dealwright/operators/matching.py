"""Fuzzy matching of account names that differ by case, spacing, punctuation or a single typo.

Names are matched on normalized keys (see ``normalize_name``) without pairwise comparison. A key
of length n yields about 2n variants with one position masked or deleted, and two keys are within
edit distance 1 if and only if they share a variant. Variants are shuffled as 128-bit hashes and
keys as short ids, so a long name increases the row count but not the row size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealwright.functions.expressions import alias_columns
from dealwright.functions.text import normalize_name
from dealwright.primitives.frames import attach, repartition_by_keys
from dealwright.primitives.graphs import connected_components
from dealwright.sources.scratch import materialize

_VARIANT_HASH_COLUMNS = ["variant_high", "variant_low"]

# Keys contain only letters and digits, so the wildcard cannot collide with a key character.
_SUBSTITUTION_VARIANT = "overlay(key PLACING '*' FROM position FOR 1)"
_INSERTION_VARIANT = "overlay(key PLACING '*' FROM position FOR 0)"
_DELETION_VARIANT = "overlay(key PLACING '' FROM position FOR 1)"


def match_orphan_accounts(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count candidates and suggest a match for each deal account missing from ``accounts``.

    Candidates are names within edit distance 1. The closest is suggested, with ties broken by the
    smallest name.
    """
    orphans, orphan_keys = _find_orphan_names_and_keys(deals, accounts)
    account_keys = _assign_key_ids(_build_name_keys(accounts))
    fuzzy_matches = _aggregate_fuzzy_matches(
        orphan_keys,
        account_keys.withColumnRenamed("names", "meetings"),
        meetings="sum(meetings)",
        key_id="min(key_id)",
    ).join(account_keys.selectExpr("key_id", "first_name AS near_name"), "key_id")
    exact_lookup = account_keys.selectExpr(
        "key", "names AS same_names", "first_name AS same_name"
    )
    # A key one edit away matches once, but an identical key matches once per masked position.
    candidate_count = "meetings - coalesce(same_names, 0) * (length(key) - 1)"
    matches = orphan_keys.join(fuzzy_matches, "digest", "left").join(
        exact_lookup, "key", "left"
    )
    return attach(orphans, matches, "key").selectExpr(
        "account",
        "deals",
        f"coalesce({candidate_count}, 0) AS candidates",
        "coalesce(same_name, near_name) AS suggested_account",
        "CASE WHEN same_name IS NOT NULL THEN 0 WHEN near_name IS NOT NULL THEN 1 END AS edits",
    )


def duplicate_account_clusters(accounts: DataFrame) -> DataFrame:
    """Cluster account names linked transitively by single edits. The smallest name is canonical."""
    return _cluster_account_names(accounts).drop("key", "component")


def _cluster_account_names(accounts: DataFrame) -> DataFrame:
    """Return the clusters with each name's ``key`` and ``component`` id (null for an empty key)."""
    names = materialize(_build_name_keys(accounts))
    keys = _assign_key_ids(names)
    variants = _explode_hashed_variants(
        keys, f"if(position <= size, {_SUBSTITUTION_VARIANT}, NULL)", _INSERTION_VARIANT
    )
    # Keys that share a variant differ by one character, so the alphabet size bounds each window
    # partition. An edge from each key to the smallest key id is enough to connect them all.
    edges = (
        variants.withColumn(
            "b", F.min("key_id").over(Window.partitionBy(*_VARIANT_HASH_COLUMNS))
        )
        .filter("key_id != b")
        .selectExpr("key_id AS a", "b")
    )
    # A component id is one of its key ids, so an isolated key can safely use its own id.
    members = keys.join(
        connected_components(edges).toDF("key_id", "component"), "key_id", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "key_id"))
    clusters = members.groupBy("component").agg(
        *alias_columns(canonical="min(first_name)", size="sum(names)")
    )
    return attach(names, attach(members, clusters, "component"), "key").selectExpr(
        "account",
        "records",
        "coalesce(canonical, account) AS canonical_account",
        "coalesce(size, 1) AS cluster_size",
        "key",
        "component",
    )


def master_names(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Map each ``account`` to ``master_account``, the canonical name of its cluster.

    A deal account missing from ``accounts`` is included and flagged ``recovered`` if all of its
    matches within edit distance 1 belong to the same cluster.
    """
    clusters = materialize(
        _cluster_account_names(accounts).selectExpr(
            "account",
            "canonical_account AS master_account",
            "key",
            "component AS cluster",
        )
    )
    orphans, orphan_keys = _find_orphan_names_and_keys(deals, accounts)
    account_keys = clusters.filter("key != ''").select("key", "cluster").distinct()
    unique_matches = _aggregate_fuzzy_matches(
        orphan_keys,
        account_keys.withColumn("rival", F.col("cluster")),
        cluster="min(cluster)",
        rival="max(rival)",
    ).filter("cluster = rival")
    masters = clusters.filter("account = master_account").select(
        "cluster", "master_account"
    )
    recovered = orphans.join(
        unique_matches.join(masters, "cluster").hint("merge"),
        F.expr("md5(key) = digest"),
    )
    return clusters.selectExpr("account", "master_account", "false AS recovered").union(
        recovered.selectExpr("account", "master_account", "true")
    )


def _find_orphan_names_and_keys(
    deals: DataFrame, accounts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return orphan account names, and their distinct non-empty keys with an MD5 ``digest``."""
    orphans = materialize(
        deals.filter("account IS NOT NULL")
        .groupBy("account")
        .agg(*alias_columns(deals="count(*)"))
        .join(accounts, "account", "anti")
        .withColumn("key", normalize_name("account"))
    )
    keys = orphans.select("key").filter("key != ''").distinct()
    return orphans, keys.withColumn("digest", F.md5("key"))


def _aggregate_fuzzy_matches(
    orphan_keys: DataFrame, account_keys: DataFrame, **totals: str
) -> DataFrame:
    """Aggregate matching account keys with ``totals``, per variant and then per orphan ``digest``.

    The merge hint prevents a broadcast join: Spark estimates the variants to be no larger than
    their source keys, although there are dozens of rows per key. Few variants repeat within a
    task, so they are repartitioned before aggregation.
    """
    account_variants = repartition_by_keys(
        _generate_one_edit_variants(account_keys, "listed", "orphan"),
        *_VARIANT_HASH_COLUMNS,
    )
    return (
        _generate_one_edit_variants(orphan_keys, "orphan", "listed")
        .join(
            account_variants.groupBy(*_VARIANT_HASH_COLUMNS)
            .agg(*alias_columns(**totals))
            .hint("merge"),
            _VARIANT_HASH_COLUMNS,
        )
        .groupBy("digest")
        .agg(*alias_columns(**totals))
    )


def _build_name_keys(accounts: DataFrame) -> DataFrame:
    return (
        accounts.groupBy("account")
        .agg(*alias_columns(records="count(*)"))
        .withColumn("key", normalize_name("account"))
    )


def _assign_key_ids(names: DataFrame) -> DataFrame:
    """Materialize one row per non-empty key, with ``key_id`` ordered by the key's smallest name."""
    return materialize(
        names.filter("key != ''")
        .groupBy("key")
        .agg(*alias_columns(first_name="min(account)", names="count(*)"))
        .orderBy("first_name")
        .withColumn("key_id", F.monotonically_increasing_id())
    )


def _generate_one_edit_variants(
    keys: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Generate variants so that keys one edit apart match exactly once across the join.

    Masked variants match substitutions, and deletion variants match a full key on the other side.
    Only the first of a run of repeated characters is deleted, since all give the same variant.
    """
    is_run_start = (
        "position = 1 OR substr(key, position, 1) != substr(key, position - 1, 1)"
    )
    return _explode_hashed_variants(
        keys,
        f"if(position <= size, {_SUBSTITUTION_VARIANT}, '{side}:' || key)",
        f"if(position <= size AND ({is_run_start}), '{other_side}:' || {_DELETION_VARIANT}, NULL)",
    )


def _explode_hashed_variants(keys: DataFrame, *variant_exprs: str) -> DataFrame:
    """Return one hashed row per non-null variant at each ``position`` from 1 to ``size + 1``."""
    return (
        keys.withColumn("size", F.length("key"))
        .withColumn("position", F.expr("explode(sequence(1, size + 1))"))
        .withColumn(
            "variant",
            F.expr(f"stack({len(variant_exprs)}, {', '.join(variant_exprs)})"),
        )
        .filter("variant IS NOT NULL")
        .withColumns(
            {name: F.xxhash64(F.lit(name), "variant") for name in _VARIANT_HASH_COLUMNS}
        )
        .drop("key", "size", "position", "variant")
    )
