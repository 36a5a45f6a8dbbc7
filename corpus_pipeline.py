"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return the columns of ``docs``. Run it with ``spark-submit corpus_pipeline.py IN OUT``.

Every stage treats null text as empty, processes long text without truncation, never reads extra
columns, and returns no rows for empty input. Deduplication keeps one row per id; the other stages
process rows with duplicate ids independently.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from dealwright.llm.decontamination import drop_contaminated
from dealwright.llm.jobs import train_quality_model, read_corpus_table
from dealwright.llm.near_duplicates import drop_near_duplicates
from dealwright.llm.packing import assemble_sequences, pack_documents
from dealwright.llm.quality import drop_low_quality
from dealwright.llm.secret_scan import redact_secrets
from dealwright.llm.tables import stored_alone
from dealwright.session import get_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier trained on ``labels``."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of near-duplicates (80% overlap in five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps with ``benchmark``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a packed sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each reads the previous stage's output from Parquet."""
    return _run_stages(read_corpus_table(spark, sf_dir), sf_dir, len(STAGES))


@stored_alone
def _run_stages(docs: DataFrame, sf_dir: str, count: int) -> DataFrame:
    """Run the first ``count`` stages, releasing each stage's input once its output is written."""
    input_df = _run_stages(docs, sf_dir, count - 1) if count > 1 else docs
    _, stage = STAGES[count - 1]
    return stage(docs.sparkSession, input_df, sf_dir)


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    options = parser.parse_args()
    assemble_sequences(run(get_session(), options.data_dir)).write.parquet(
        options.output_dir
    )


if __name__ == "__main__":
    main()
