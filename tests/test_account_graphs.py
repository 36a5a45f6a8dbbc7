"""Tests for account hierarchies and fuzzy name matching against plain Python reference results."""

import random

import pytest

from dealwright.operators import hierarchy, matching
from dealwright.primitives.frames import create_literal_df
from dealwright.primitives.graphs import Forest, connected_components
from tests.support.compare import assert_same_rows, column, rows
from tests.support.tables import account, make_crm, deal


def test_revenue_rollup_handles_deep_wide_and_cyclic_hierarchies(spark):
    parents = {f"c{n}": f"c{n - 1}" for n in range(1, 130)} | {
        f"w{n}": "c64" for n in range(50)
    }
    parents |= {"c0": None, "x": "y", "y": "z", "z": "x", "tail": "x"}
    crm = make_crm(
        spark,
        [deal(name, account=name, value=1.25) for name in parents],
        accounts=[
            account(name, subsidiary_of=parent) for name, parent in parents.items()
        ],
    )
    subtree_stats = {f"c{n}": (n, 130 - n + 50 * (n <= 64)) for n in range(130)}
    subtree_stats |= {f"w{n}": (65, 1) for n in range(50)}
    assert_same_rows(
        rows(hierarchy.account_family_revenue(crm.deals, crm.dimensions.accounts)),
        [
            (name, "c0", depth, n, 1.25, n, 0, 1.25 * n)
            for name, (depth, n) in subtree_stats.items()
        ],
    )


def test_chain_traversal_takes_logarithmic_iterations(spark):
    chain_df = spark.range(1000).selectExpr("id AS node", "nullif(id, 0) - 1 AS parent")
    forest = Forest.trace(chain_df)
    assert len(forest.jumps) <= 10
    assert sorted(rows(forest.rooted)) == [(node, 0, node) for node in range(1000)]


def test_connected_components_of_path_star_and_cycle(spark):
    edges = [(n, n + 1) for n in range(399)] + [(400, n) for n in range(401, 500)]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500)]
    labels = dict(
        rows(
            connected_components(create_literal_df(spark, edges, "a bigint, b bigint"))
        )
    )
    components = {
        frozenset(n for n in labels if labels[n] == label) for label in labels.values()
    }
    assert components == {
        frozenset(range(*span)) for span in [(0, 400), (400, 500), (500, 503)]
    }


def normalize_name(name):
    return "".join(char for char in name.lower() if char.isalpha() or char.isdecimal())


def name_edit_distance(left, right):
    """Return the Levenshtein distance between two names after normalization.

    Return 9 (no match) if either normalized name is empty or their lengths differ by more than one.
    """
    left = normalize_name(left)
    right = normalize_name(right)
    if not left or not right or abs(len(left) - len(right)) > 1:
        return 9
    curr_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, curr_row = curr_row, [i]
        for j, b in enumerate(right):
            curr_row.append(
                min(prev_row[j] + (a != b), prev_row[j + 1] + 1, curr_row[j] + 1)
            )
    return curr_row[-1]


@pytest.fixture(scope="module")
def names():
    """Generate names for the accounts and deals tables, using a tiny alphabet for near matches."""
    rng = random.Random(2)
    short_names = [
        "".join(rng.choices("aaAbéд𠮷1 -", k=rng.randint(0, 9))) for _ in range(260)
    ]
    long_name = "ab" * 150
    account_names = [
        *short_names[:130],
        long_name + "c" + long_name,
        long_name + long_name,
    ]
    return account_names, [
        *short_names[130:],
        long_name + "d" + long_name,
        "x" + long_name + long_name + "x",
    ]


def test_orphan_matching_counts_each_candidate_once(spark, names):
    account_names, deal_accounts = names
    crm = make_crm(
        spark,
        [deal(account=name) for name in deal_accounts],
        accounts=list(map(account, account_names)),
    )
    expected = []
    for name in {name.strip() for name in deal_accounts} - {
        name.strip() for name in account_names
    }:
        distances = {
            (name_edit_distance(name, other), other.strip()) for other in account_names
        }
        candidates = sorted(pair for pair in distances if pair[0] <= 1)
        distance, best_match = candidates[0] if candidates else (None, None)
        expected.append(
            (
                name,
                [n.strip() for n in deal_accounts].count(name),
                len(candidates),
                best_match,
                distance,
            )
        )
    matches_df = matching.match_orphan_accounts(crm.deals, crm.dimensions.accounts)
    assert_same_rows(rows(matches_df), expected)


def test_duplicate_clusters_include_transitive_matches(spark, names):
    accounts_df = make_crm(
        spark, [], accounts=list(map(account, names[0]))
    ).dimensions.accounts
    account_names = column(accounts_df, "account")
    clusters = []
    for name in set(account_names):
        linked = [
            c
            for c in clusters
            if any(name_edit_distance(name, other) <= 1 for other in c)
        ]
        clusters = [c for c in clusters if c not in linked] + [{name}.union(*linked)]
    assert max(map(len, clusters)) > 5
    assert_same_rows(
        rows(matching.duplicate_account_clusters(accounts_df)),
        [
            (name, account_names.count(name), min(c), len(c))
            for c in clusters
            for name in c
        ],
    )
