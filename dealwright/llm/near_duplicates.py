"""Near-duplicate document clustering using MinHash LSH with sequential Bayesian verification.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share a signature band become candidates. Within each LSH bucket, signatures
   are compared in batches and pairs unlikely to reach the threshold are pruned.
3. The remaining pairs form candidate clusters. Only their members' texts are shuffled, once each,
   and the candidates within each cluster are verified on their full shingle sets.
4. Connected components are computed over the verified edges and the duplicates from step 1.

No step materializes all pairs: tasks emit only edges that merge separate components.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from dealwright.functions.expressions import alias_columns
from dealwright.llm.bloom import BloomFilter, bloom_left_join
from dealwright.llm.components import smallest_reachable, with_components
from dealwright.llm.linking import spanning_links
from dealwright.llm.signatures import NUM_HASHES, SimilarityConfig, signature
from dealwright.llm.tables import materialize_compressed, stored_alone, row_as_struct
from dealwright.llm.workers import lean
from dealwright.primitives.frames import attach

# Approximate number of documents a task compares at a time. Long documents count once per
# _SHINGLES_PER_DOCUMENT shingles.
BLOCK_DOCUMENTS = 2048
_SHINGLES_PER_DOCUMENT = 1024


@stored_alone
def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is tokenized on ASCII whitespace, and only A-Z is lowercased. ``component_id`` is the
    smallest id in the connected component, and that document is kept. Rows with a null id, null
    text or no words are never linked and are kept. Rows with the same id are treated as one
    document with the combined edges of all their texts.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    minhash_df = materialize_compressed(_compute_minhash_signatures(texts, similarity))
    valid_df = minhash_df.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_df = materialize_compressed(
        valid_df.groupBy("content", "signature", "n_shingles").agg(
            *alias_columns(node="min(doc_id)")
        )
    )
    doc_to_node = attach(valid_df, distinct_df.select("content", "node"), "content")

    signatures = distinct_df.select("node", *alias_columns(payload="signature"))
    buckets = _assign_lsh_buckets(distinct_df, similarity.band_width)
    candidate_edges = spanning_links(
        buckets, signatures, similarity.plausible, block_documents
    )
    clusters = smallest_reachable(candidate_edges)

    weight_expr = f"ceil(n_shingles / {_SHINGLES_PER_DOCUMENT})"
    members = clusters.join(distinct_df, "node").select(
        "node", *alias_columns(group="component", weight=weight_expr)
    )
    candidate_texts = BloomFilter.of(clusters, "node").possible(
        texts.toDF("node", "payload")
    )
    verified_edges = spanning_links(
        members, candidate_texts.distinct(), similarity.confirmed, block_documents
    )
    components = smallest_reachable(
        verified_edges.union(doc_to_node.select("node", "doc_id"))
    )
    return with_components(
        minhash_df.select("doc_id", "n_shingles"), components, "doc_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id, keep the one whose text sorts last. All null-id rows are kept.
    """
    duplicate_ids = materialize_compressed(
        near_duplicate_groups(docs, similarity)
        .groupBy("doc_id", "kept")
        .count()
        .filter("doc_id IS NOT NULL AND (NOT kept OR count > 1)")
        .select("doc_id", "kept")
    )
    struct_df = docs.select(row_as_struct(), *alias_columns(doc_id="bigint(doc_id)"))
    flagged_df = bloom_left_join(struct_df, duplicate_ids, "doc_id")
    deduplicated_df = flagged_df.filter("kept IS NULL").select("row")
    if not duplicate_ids.filter("kept").isEmpty():
        same_id_groups = flagged_df.filter("kept").groupBy("doc_id")
        deduplicated_df = deduplicated_df.union(
            same_id_groups.agg(
                *alias_columns(row="max_by(row, struct(row.text))")
            ).select("row")
        )
    return deduplicated_df.select("row.*")


def _compute_minhash_signatures(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    @lean
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            signature_rows = [
                (
                    len(shingles),
                    xxh3_128_digest(shingles),
                    signature(shingles).tobytes(),
                )
                for shingles in similarity.shingle_sets(batch["text"])
            ]
            columns = [
                batch["doc_id"],
                *map(pa.array, zip(*signature_rows, strict=True)),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "content", "signature"]
            )

    return texts.mapInArrow(
        compute_signatures,
        "doc_id long, n_shingles long, content binary, signature binary",
    )


def _assign_lsh_buckets(distinct_df: DataFrame, band_width: int) -> DataFrame:
    bands = F.explode(F.sequence(F.lit(0), F.lit(NUM_HASHES // band_width - 1))).alias(
        "band"
    )
    bucket_expr = (
        f"xxhash64(band, substring(signature, band * {band_width} + 1, {band_width}))"
    )
    banded_df = distinct_df.select("node", "signature", bands)
    return banded_df.select("node", *alias_columns(group=bucket_expr, weight="1L"))
