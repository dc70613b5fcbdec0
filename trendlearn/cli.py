"""Command-line interface. Each command maps to a job function whose parameters become options."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trendlearn.jobs import digits, saved_models, stored_knn, tables, trending
from trendlearn.jobs.commands import run_command, summary
from trendlearn.jobs.output import JobOutput
from trendlearn.plans.catalog import all_queries


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str
) -> DataFrame:
    """Run a predefined query and write its result; use the 'queries' command to list them."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(f"Unknown query: {name}")
    output = JobOutput(spark, output_path)
    return output.write_table(queries[name](spark, data_dir))


def list_queries() -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name}: {summary(query)}")


COMMANDS: dict[str, Callable] = {
    "category-overlap": trending.run_category_overlap,
    "view-growth": trending.run_view_growth,
    "trending-impact": tables.run_trending_impact,
    "load-trending": trending.load_trending,
    "quarantine-trending": trending.quarantine_trending,
    "ingest-trending": trending.ingest_trending,
    "merge-trending": tables.merge_trending,
    "load-digits": digits.load_labeled,
    "load-split-digits": digits.load_split,
    "quarantine-digits": digits.quarantine_labeled,
    "knn": digits.run_knn,
    "split-knn": digits.run_split_knn,
    "bulk-knn": digits.run_bulk_labeling,
    "store-knn": stored_knn.create_classifier,
    "update-knn": stored_knn.add_delivery,
    "logistic-raw": digits.run_logistic_raw,
    "logistic-pca": digits.run_logistic_pca,
    "naive-bayes": digits.run_naive_bayes,
    "knn-sweep": tables.run_knn_sweep,
    "knn-costs": tables.run_knn_costs,
    "knn-speedup": tables.run_speedup_report,
    "train": tables.train_logistic_model,
    "score": tables.run_scoring,
    "train-raw": saved_models.train_raw_model,
    "score-raw": saved_models.score_raw_model,
    "train-components": saved_models.train_components,
    "project": saved_models.project_images,
    "stream": tables.run_stream,
    "query": run_query,
    "queries": list_queries,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print the job's report if it writes one."""
    run_command("trendlearn", COMMANDS, argv)
