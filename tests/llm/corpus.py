"""Small synthetic corpora and helpers for the tests."""

import random
import re

import duckdb
import pyarrow as pa

from tests.support.compare import assert_same_rows, rows

# Names that the operators use for their internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "size",
    "spans",
    "kept",
    "score",
    "start",
    "node",
    "_block",
    "a.b",
)


def generate_text(seed, num_words, vocabulary=5000):
    """Generate reproducible random text. Texts with different seeds share almost no n-grams."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_documents():
    """Return documents with nulls, blanks, unusual characters, duplicates and a long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n "),
        (903, "x"),
        (904, "ÀÉ İstanbul \u212a 😀 zero\x00byte\u00a0nbsp\r\nLine"),
        (905, generate_text("twice", 60)),
        (905, generate_text("twice", 60)),
        (906, generate_text("one", 50)),
        (906, generate_text("other", 50)),
        (None, generate_text("nameless", 50)),
        (None, None),
        (907, generate_text("long", 150_000)),
    ]


def table(spark, records, **column_types):
    """Create a DataFrame with three partitions from tuples."""
    columns = [
        pa.array([row[i] for row in records], dtype)
        for i, dtype in enumerate(column_types.values())
    ]
    return spark.createDataFrame(pa.table(columns, list(column_types))).repartition(3)


def documents(spark, records):
    """Create a DataFrame from (ID, text) pairs, with extra columns to expose name collisions."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())
    padded = [(*row, *CONFLICTING_COLUMN_NAMES) for row in records]
    return table(spark, padded, doc_id=pa.int64(), text=pa.string(), **extra_columns)


def lower(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def words(text):
    """Tokenize text into runs of lowercased ASCII letters, digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same columns and rows as a DuckDB query on the corpus tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        assert df.columns == [entry[0] for entry in result.description]
        assert_same_rows(rows(df), result.fetchall())


def find_min_reachable_nodes(edges):
    """Map each node in ``edges`` to the smallest node in its connected component."""
    edges = list(edges)
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
