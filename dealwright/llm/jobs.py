"""Jobs that apply each corpus operator to a full table and return a report with one row per input.

Reports contain counts and digests instead of text and token ids, so two runs can be compared
cheaply. Call the operators directly to get the text, spans and ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwright.functions.expressions import alias_columns
from dealwright.llm import quality, sharding
from dealwright.llm.boosting import Forest
from dealwright.llm.decontamination import compute_benchmark_overlap
from dealwright.llm.embeddings import near_duplicate_vectors
from dealwright.llm.license_templates import FAMILY_NAMES
from dealwright.llm.licenses import scan_licenses
from dealwright.llm.near_duplicates import near_duplicate_groups
from dealwright.llm.packing import SEQUENCE_LENGTH, pack_pieces
from dealwright.llm.repeats import remove_repeats
from dealwright.llm.secret_scan import scan_secrets
from dealwright.llm.signatures import SimilarityConfig
from dealwright.llm.spans import total_span_length
from dealwright.llm.tokens import tokenize_documents
from dealwright.llm.url_filter import apply_url_rules
from dealwright.primitives.frames import create_literal_df

SHARDS = 16

# Hold out one third of the documents from classifier training.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 = 1"

# Crawl policy rules as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> Forest:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT ({HOLDOUT_CONDITION})"
    )
    return quality.fit_quality_classifier(
        read_corpus_table(spark, data_dir), train_labels
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token sequences."""
    chunks = tokenize_documents(read_corpus_table(spark, data_dir), SEQUENCE_LENGTH)
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards of nearly equal byte size.

    ``grown_shard`` is null because adding a shard requires recomputing all size-balanced shards.
    """
    doc_metadata = read_corpus_table(spark, data_dir).select(
        "doc_id",
        *alias_columns(
            size=sharding.text_size(),
            text_crc32="crc32(coalesce(text, ''))",
            law="'bytes'",
            order=F.array(*sharding.text_sort_key()),
        ),
    )
    sort_key = [F.col("order")[i] for i in range(len(sharding.text_sort_key()))]
    sharded_df = sharding.assign_shards(doc_metadata, SHARDS, sort_key, F.col("size"))
    return sharded_df.drop("order").withColumn("grown_shard", F.lit(None).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, prediction and holdout flag."""
    score = quality.quality_score(train_quality_model(spark, data_dir))
    return (
        read_corpus_table(spark, data_dir)
        .select("doc_id", *alias_columns(held_out=HOLDOUT_CONDITION, score=score))
        .withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document. The counts and digest exclude ``weak`` spans."""
    span_list_sql = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"
        for kind in ("assign", "access", "hex")
    }
    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *alias_columns(
            **count_exprs,
            base_sha256=f"sha2({span_list_sql.format('filter(spans, s -> NOT s.weak)')}, 256)",
            spans=span_list_sql.format("spans"),
        ),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist: str | None = None
) -> DataFrame:
    """Return each page's verdict under the crawl policy. Unmatched URLs are allowed.

    ``blocklist`` is an optional path to a Parquet table whose ``url`` column lists additional URLs
    to block.
    """
    blocklist_df = spark.read.parquet(blocklist) if blocklist else None
    rules = create_literal_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), rules, blocklist_df
    ).drop("listed")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_columns = alias_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    overlap = compute_benchmark_overlap(read_corpus_table(spark, data_dir), benchmark)
    return overlap.select("doc_id", "n_words", "n_hit", *item_columns, "contaminated")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all repeated spans of 200 bytes or more."""
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        *alias_columns(
            n_removed=total_span_length(F.col("spans")),
            n_spans="bigint(size(spans))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses. Base columns cover only verbatim license family names."""
    label_list_sql = "array_join(sort_array(array_distinct({}.label)), ',')"
    family_matches = (
        f"filter(matches, m -> m.verbatim AND m.template < {len(FAMILY_NAMES)})"
    )
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir)).withColumn(
        "base", F.expr(family_matches)
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_base="bigint(size(base))",
            first_word="array_min(base.start)",
            last_word="array_max(base.start)",
            base_labels=label_list_sql.format("base"),
            labels=label_list_sql.format("matches"),
            score="coalesce(array_max(matches.score), 0D)",
        ),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), SimilarityConfig(words=2)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and neighbor count at a cosine similarity of at least 0.9."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


JOBS = (
    packed_pieces,
    document_shards,
    quality_scores,
    secret_findings,
    url_verdicts,
    benchmark_contamination,
    repeated_passages,
    license_findings,
    near_duplicate_documents,
    near_duplicate_embeddings,
)
