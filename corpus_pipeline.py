"""Convert raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory.
All but the last return only the ``documents`` columns. See each stage's operator for how it
handles nulls, empty and long texts, duplicate rows and empty inputs.

To run the pipeline and write the result: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_PATH``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.jobs.output import JobOutput
from trendlearn.llm import byte_bpe, mixing, quality, secret_scan, simhash
from trendlearn.llm.queries import load_vocabulary
from trendlearn.llm.tables import in_fold, read_table
from trendlearn.session import build_session
from trendlearn.workspace import materialize, scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier, holding out 20% of the labels for evaluation.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    train_labels = read_table(spark, sf_dir, "labels").filter(~in_fold(0, 5))
    return quality.train_classifier(docs, train_labels).keep_good(docs.select(COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each SimHash group.

    Null and blank texts form one group, null ids sort last, and duplicate rows collapse to one.
    """
    return simhash.drop_near_duplicates(
        docs.select(COLUMNS), shingle_words=3, max_distance=2
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. Documents without secrets are unchanged.

    All rows are preserved, including duplicates and rows with null or empty text.
    """
    ledger = secret_scan.SecretLedger(spark, scratch_path(spark, "secret-ledger"))
    ledger.update(docs)
    n_chars = F.when(F.size("findings") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        ledger.annotate(docs.select(COLUMNS))
        .withColumn(
            "text", secret_scan.redact_findings(F.col("text"), F.col("findings"))
        )
        .withColumn("n_chars", n_chars)
        .select(COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match cyclic source weights (1, 2, 3, 1, ...).

    Each document appears up to three times with its original id. Null counts as a separate source.
    For texts with no words, the copy count is the integer part of the source's sampling rate.
    """
    allocated_df = mixing.allocate_copies(
        docs.select(COLUMNS), mixing.assign_cyclic_weights(docs)
    )
    return mixing.explode_copies(allocated_df).select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, and replace ``text`` with the decoded tokens.

    Returns one row per input row. Null text becomes an empty string with no token ids.
    """
    encoded_df = byte_bpe.encode(
        docs.select(COLUMNS), load_vocabulary(), round_trip=True
    )
    return encoded_df.withColumn("text", F.col("decoded").cast("string")).select(
        *COLUMNS, "token_ids", F.size("token_ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line. The output directory must not already exist."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_path")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    output = JobOutput(spark, args.output_path)
    output.write_table(run(spark, args.data_dir))


if __name__ == "__main__":
    main()
