"""Run small queries concurrently, since each spends most of its time waiting for Spark."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from trendlearn.plans.catalog import all_queries


def get_selected_case_names(request, test_func):
    """Return the distinct ``name`` parameters of the test's cases selected for this run."""
    cases = (item for item in request.session.items if item.function is test_func)
    return list(dict.fromkeys(case.callspec.params["name"] for case in cases))


@contextmanager
def prefetched(spark, data_dir, names):
    """Submit the named queries and yield their Arrow table futures, keyed by query name."""
    queries = all_queries()

    def run_query(name):
        return queries[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(run_query, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)
