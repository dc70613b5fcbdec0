from collections import defaultdict

import pytest
from tests.support.brute_force import read_table_rows
from tests.support.compare import assert_same_rows, collect_rows
from trendlearn.llm import queries
from trendlearn.llm.mixing import allocate_copies, assign_cyclic_weights, explode_copies


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if weights[source] * per_weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * per_weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3.0 * sizes[source]
            del weights[source]


def make_documents(spark, num_docs, source_expr, word_count_expr):
    return spark.range(num_docs).selectExpr(
        "id AS doc_id",
        f"{source_expr} AS source",
        f"repeat('w ', int({word_count_expr})) AS text",
    )


def test_allocation_is_deterministic_and_within_half_a_document_of_target(
    spark, many_tasks
):
    docs = make_documents(
        spark, 6000, "nullif(string(int(log2(id + 1))), '10')", "id * 7919 % 41"
    )
    allocated_df = allocate_copies(docs, assign_cyclic_weights(docs))
    rows_by_source = defaultdict(list)
    for row in allocated_df.collect():
        rows_by_source[row.source, row.source_size, row.target].append(row)
    for (_, source_size, target), source_rows in rows_by_source.items():
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            target, abs=20
        )
        assert {row.copies - target // max(source_size, 1) for row in source_rows} <= {
            0,
            1,
        }
    shuffled_df = docs.repartition(5)
    assert_same_rows(
        allocate_copies(shuffled_df, assign_cyclic_weights(shuffled_df)),
        collect_rows(allocated_df),
    )


def test_sampling_is_proportional_to_size_and_excludes_unweighted_sources(spark):
    docs = make_documents(
        spark, 30_000, "if(id < 27000, 'in', 'out')", "pow(2, id % 3)"
    )
    weights_df = spark.createDataFrame([("in", 1), ("absent", 5)], ["source", "weight"])
    allocated_df = allocate_copies(docs, weights_df, share=0.27, seed=3)
    rates = [("in", size, size / 10) for size in (1, 2, 4)] + [
        ("out", n, 0.0) for n in (1, 2, 4)
    ]
    assert_same_rows(
        allocated_df.groupBy("source", "size").avg("copies"), rates, tolerance=0.015
    )
