"""Predefined corpus queries, each a function of ``(spark, data_dir)``."""

import os
from dataclasses import replace
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.llm import (
    byte_bpe,
    impact_search,
    language_id,
    language_model,
    mixing,
    multiprobe,
    quality,
    secret_scan,
    sharding,
    simhash,
)
from trendlearn.llm.tables import in_fold, read_table
from trendlearn.llm.texts import null_to_empty
from trendlearn.workspace import scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(1, 3)
    )
    profiles = language_id.fit_profiles(documents.filter(~F.col("held_out")))
    return profiles.identify(documents).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in each document, starting from an empty ledger.

    Base rule spans cover the full match, so an assignment's span starts at its keyword.
    """
    documents = read_table(spark, data_dir, "documents")
    rules = [
        replace(rule, with_context=rule in secret_scan.BASE_RULES)
        for rule in secret_scan.RULES
    ]
    ledger = secret_scan.SecretLedger(
        spark, scratch_path(spark, "secret-ledger"), rules
    )
    ledger.update(documents)
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return ledger.annotate(documents).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _sha256(format_spans(filter_findings(*base_kinds))).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model, holding out a seventh of them from training."""
    documents = read_table(spark, data_dir, "documents")
    scores = language_model.fit_corpus_model(
        documents, training=~in_fold(2, 7)
    ).scores()
    held_out = (~F.col("trained_on")).alias("held_out")
    return scores.select(
        "doc_id", held_out, *scores.drop("doc_id", "trained_on").columns
    )


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards whose row counts differ by at most one."""
    sharded = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), shards=16
    )
    return sharded.select(
        "doc_id",
        (F.octet_length(null_to_empty()).cast("long") + 1).alias("size"),
        F.crc32(null_to_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def cosine_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate cosine neighbours for each vector whose id is divisible by 50."""
    neighbors, _ = multiprobe.nearest(*_load_queries_and_embeddings(spark, data_dir))
    return neighbors


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = quality.train_classifier(documents, labels).score(documents)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode(
        documents, load_vocabulary(tokenizer_dir), round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(" ", F.col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document under source weights 1, 2, 3, 1, 2, 3, ..."""
    documents = read_table(spark, data_dir, "documents")
    allocated = mixing.allocate_copies(
        documents, mixing.assign_cyclic_weights(documents)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five integer inner products for each vector whose id is divisible by 50."""
    return impact_search.top_k(*_load_queries_and_embeddings(spark, data_dir))


TOP_INNER_PRODUCTS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ),
    scores AS (
        SELECT q.vec_id AS query_id, v.vec_id,
               list_inner_product(q.vector, v.vector)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 5
"""


def load_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.Vocabulary:
    """Load the 50,000 BPE ranks from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return byte_bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )


def _load_queries_and_embeddings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    embeddings = read_table(spark, data_dir, "embeddings")
    return embeddings.filter(F.col("vec_id") % 50 == 0), embeddings


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)
