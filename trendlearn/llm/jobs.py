"""Parquet-to-Parquet jobs for the corpus operators: ``python -m trendlearn.llm COMMAND``.

Each job fails fast if its output path, or the model path it writes to, already exists. See the
underlying operator for how edge-case rows are handled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.jobs.commands import run_command
from trendlearn.jobs.output import JobOutput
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
from trendlearn.sources.paths import require_absent


def train_languages(spark: SparkSession, input_path: str, model_path: str) -> None:
    """Fit and save an n-gram profile for each lang in the documents."""
    require_absent(spark, model_path)
    language_id.fit_profiles(spark.read.parquet(input_path)).save(spark, model_path)


def identify_languages(
    spark: SparkSession, input_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Add lang_pred and its score to each document, using saved profiles."""
    output = JobOutput(spark, output_path)
    profiles = language_id.LanguageProfiles.load(spark, model_path)
    return output.write_table(profiles.identify(spark.read.parquet(input_path)))


def train_quality(
    spark: SparkSession, input_path: str, labels_path: str, model_path: str
) -> None:
    """Train and save a quality classifier from documents and (doc_id, quality) labels."""
    require_absent(spark, model_path)
    documents, labels = map(spark.read.parquet, (input_path, labels_path))
    quality.train_classifier(documents, labels).save(spark, model_path)


def score_quality(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    threshold: float = quality.THRESHOLD,
) -> DataFrame:
    """Add a quality score and predicted label to each document, using a saved classifier."""
    output = JobOutput(spark, output_path)
    classifier = quality.QualityClassifier.load(spark, model_path)
    return output.write_table(
        classifier.score(spark.read.parquet(input_path), threshold)
    )


def score_perplexity(
    spark: SparkSession,
    input_path: str,
    training_path: str,
    output_path: str,
    order: int = 3,
) -> DataFrame:
    """Compute each document's log10 probability and perplexity, training on a separate corpus."""
    output = JobOutput(spark, output_path)

    def read_texts(path: str, training: bool) -> DataFrame:
        return spark.read.parquet(path).select(
            "doc_id", "text", F.lit(training).alias("training")
        )

    corpus = read_texts(training_path, True).union(read_texts(input_path, False))
    scores = language_model.fit_corpus_model(corpus, F.col("training"), order).scores()
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity")
    unseen = scores.filter(~F.col("trained_on"))
    return output.write_table(
        unseen.select("doc_id", "n_tokens", "n_known", "score", perplexity)
    )


def scan_secrets(
    spark: SparkSession,
    input_path: str,
    ledger_path: str,
    output_path: str,
    path_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """List the paths containing secrets and their findings, reusing scans already in the ledger.

    The output includes the type and location of each secret, never its value. The report gives the
    number of (text, rule) pairs that had to be scanned.
    """
    output = JobOutput(spark, output_path)
    versions = spark.read.parquet(input_path)
    ledger = secret_scan.SecretLedger(spark, ledger_path)
    num_scanned = ledger.update(versions, path_columns)
    leaks = ledger.annotate(versions).filter(F.size("findings") > 0)
    table = output.write_table(leaks.select(*path_columns, "findings"))
    output.write_report(
        _single_line_df(spark, f"Pairs of text and rule scanned: {num_scanned}")
    )
    return table


def drop_near_duplicates(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates."""
    output = JobOutput(spark, output_path)
    documents = spark.read.parquet(input_path)
    return output.write_table(
        simhash.drop_near_duplicates(documents, shingle_words, max_distance)
    )


def mix_sources(
    spark: SparkSession,
    input_path: str,
    weights_path: str,
    output_path: str,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Downsample and upsample documents so that word counts follow a (source, weight) table."""
    output = JobOutput(spark, output_path)
    documents, weights = map(spark.read.parquet, (input_path, weights_path))
    allocated = mixing.allocate_copies(documents, weights, share, max_copies, seed)
    return output.write_table(mixing.explode_copies(allocated))


def encode_texts(
    spark: SparkSession, input_path: str, ranks_path: str, output_path: str
) -> DataFrame:
    """Replace each text with its token_ids, using a rank file on the submitting machine."""
    output = JobOutput(spark, output_path)
    vocabulary = byte_bpe.Vocabulary.load(ranks_path)
    return output.write_table(
        byte_bpe.encode(spark.read.parquet(input_path), vocabulary)
    )


def decode_tokens(
    spark: SparkSession, input_path: str, ranks_path: str, output_path: str
) -> DataFrame:
    """Decode each row's token_ids and add the resulting bytes as a column."""
    output = JobOutput(spark, output_path)
    vocabulary = byte_bpe.Vocabulary.load(ranks_path)
    return output.write_table(
        byte_bpe.decode(spark.read.parquet(input_path), vocabulary)
    )


def write_shards(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
) -> None:
    """Write the rows to balanced shards, each sorted by slot."""
    require_absent(spark, output_path)
    assigned = sharding.assign_shards(
        spark.read.parquet(input_path), shards, key, slack
    )
    sharding.write_shards(assigned, output_path)


def search_cosine(
    spark: SparkSession,
    input_path: str,
    queries_path: str,
    output_path: str,
    k: int = 5,
    recall: float = multiprobe.IndexConfig.recall,
) -> DataFrame:
    """Find each query's k approximate nearest neighbours by cosine; report tuning-sample recall."""
    output = JobOutput(spark, output_path)
    queries, rows = map(spark.read.parquet, (queries_path, input_path))
    neighbors, tuning = multiprobe.nearest(
        queries, rows, k, multiprobe.IndexConfig(recall=recall)
    )
    table = output.write_table(neighbors)
    report = (
        f"Recall on the tuning sample: {tuning.recall:.3f} with {tuning.probes} probes"
    )
    output.write_report(_single_line_df(spark, report))
    return table


def search_inner_product(
    spark: SparkSession,
    input_path: str,
    queries_path: str,
    output_path: str,
    k: int = 5,
    scale: int = 256,
) -> DataFrame:
    """Find each query's exact top k by inner product over quantised vectors."""
    output = JobOutput(spark, output_path)
    queries, rows = map(spark.read.parquet, (queries_path, input_path))
    return output.write_table(impact_search.top_k(queries, rows, k, scale))


COMMANDS: dict[str, Callable] = {
    "train-languages": train_languages,
    "identify-languages": identify_languages,
    "train-quality": train_quality,
    "score-quality": score_quality,
    "score-perplexity": score_perplexity,
    "scan-secrets": scan_secrets,
    "drop-near-duplicates": drop_near_duplicates,
    "mix-sources": mix_sources,
    "encode": encode_texts,
    "decode": decode_tokens,
    "shard": write_shards,
    "search-cosine": search_cosine,
    "search-inner-product": search_inner_product,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print the job's report if it writes one."""
    run_command("trendlearn.llm", COMMANDS, argv)


def _single_line_df(spark: SparkSession, text: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(F.lit(text).alias("line"))
