"""Near-duplicate detection using SimHash (Charikar, 2002) and Golay-code fuzzy hashing.

Each fingerprint is split into three segments. If two fingerprints differ in at most two bits then,
by the pigeonhole principle, one segment is equal and the next (cyclically) differs in at most one
bit. A bucket key therefore combines one exact segment with the index of a codeword near the next.
At distance three, two segments differ in at most one bit each, and both are decoded. Fingerprints
are joined on the bucket key and their Hamming distance is verified.

Fingerprints are deduplicated before the search. Hot buckets skip the pairwise join: their members
are connected, with no loss of accuracy, through shared midpoints in Hamming space.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.kernels.arrays import to_ragged_lists
from trendlearn.llm import golay
from trendlearn.llm.components import find_connected_components
from trendlearn.llm.texts import hash_strings, map_texts, split_words
from trendlearn.operators.distribution import repartition_for_write, spread
from trendlearn.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HOT_BUCKET_THRESHOLD = 128

_SEED = 42
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a 64-bit SimHash as a long, by strict bitwise majority over the shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    ``shingle_words`` words forms a single shingle. Null and blank texts hash to 0.
    """
    return map_texts(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long", text
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row, ignoring other columns.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest id in the connected component. It is null only if all ids in the component are.
    Null and blank texts form one group. Duplicate rows are preserved, texts are never truncated,
    and empty input produces empty output.
    """
    rows, nodes = _fingerprint_and_cluster(documents, shingle_words, max_distance)
    row_count = rows.count()
    min_ids = _min_identity_by(nodes, "root").selectExpr(
        "root", "identity.doc_id AS component_id"
    )
    labeled = nodes.join(
        materialize(repartition_for_write(min_ids, row_count), "leaders"), "root"
    )
    component_ids = materialize(
        repartition_for_write(labeled.select("fingerprint", "component_id"), row_count),
        "names",
    )
    return rows.join(component_ids, "fingerprint").select(
        "identity.doc_id", *component_ids.columns
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, preserving all columns.

    Null ids sort last, ties are broken by text hash, and identical rows are deduplicated.
    Groups are defined as in :func:`near_duplicate_groups`.
    """
    _, nodes = _fingerprint_and_cluster(documents, shingle_words, max_distance)
    return (
        documents.select(_row_identity(), F.struct("*").alias("row"))
        .groupBy("identity")
        .agg(F.first("row").alias("row"))
        .join(_min_identity_by(nodes, "root"), "identity")
        .select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges ``(a, b)`` that connect all distinct fingerprints within ``max_distance``.

    ``hot_threshold`` limits the pairs generated per bucket without affecting the components.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("Three segments can cover distances from 0 to 3 only")
    decoder = golay.ListDecoder()

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in range(len(_SEGMENTS)):
                yield _bucket_entries(batch[0].to_numpy(), table, max_distance, decoder)

    entries = spread(fingerprints.select("fingerprint")).mapInArrow(
        assign_buckets, "bucket long, a long, nearest boolean"
    )
    bucket_sizes = entries.groupBy("bucket").count()
    hot_keys = materialize(
        bucket_sizes.filter(F.col("count") > hot_threshold), "crowded-buckets"
    )
    regular_entries = entries.join(hot_keys, "bucket", "left_anti")
    # One join side needs only its nearest codeword, since any near duplicate also emits it.
    nearest_entries = regular_entries.filter("nearest").select(
        "bucket", F.col("a").alias("b")
    )
    verified_pairs = (
        regular_entries.join(nearest_entries, "bucket")
        .filter(F.col("a") > F.col("b"))
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )
    hot_nodes = entries.join(hot_keys, "bucket", "left_semi").select("a").distinct()
    return verified_pairs.select("a", "b").union(
        _find_edges_via_midpoints(hot_nodes, max_distance)
    )


def _find_edges_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints sharing a midpoint to a hub within ``max_distance`` of all of them."""
    masks = np.array(golay.bit_patterns(64, (max_distance + 1) // 2), np.uint64).view(
        np.int64
    )
    midpoint_window = Window.partitionBy(F.col("a").bitwiseXOR(F.col("flip")))
    hub = F.min(F.when(F.bit_count("flip") <= max_distance // 2, F.col("a"))).over(
        midpoint_window
    )
    edges = fingerprints.withColumn("flip", F.explode(F.lit(masks))).select(
        "a", hub.alias("b")
    )
    return edges.filter(F.col("a") != F.col("b"))


def _row_identity() -> Column:
    """Build a row key that sorts by id, with nulls last.

    The type must exactly match that of materialized keys when read back. Otherwise, joining with
    them would add an implicit cast and shuffle the texts again.
    """
    row_key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    return row_key.cast(
        "struct<unnamed boolean, doc_id bigint, text_hash bigint>"
    ).alias("identity")


def _min_identity_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.min("identity").alias("identity"))


def _fingerprint_and_cluster(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each fingerprint's minimum identity and component root."""
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    rows = materialize(
        documents.select(_row_identity(), fingerprint_col), "fingerprints"
    )
    row_count = rows.count()
    nodes = materialize(
        repartition_for_write(_min_identity_by(rows, "fingerprint"), row_count), "nodes"
    )
    roots = find_connected_components(
        find_near_duplicate_edges(nodes, max_distance), row_count
    ).toDF("fingerprint", "root")
    nodes_with_roots = nodes.join(roots, "fingerprint", "left")
    return rows, nodes_with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def _bucket_entries(
    fingerprints: np.ndarray, table: int, max_distance: int, decoder: golay.ListDecoder
) -> pa.RecordBatch:
    """Key each fingerprint by segment ``table`` and the next; decoding can yield multiple keys."""
    keys = np.full(len(fingerprints), table)
    nearest = np.ones(len(fingerprints), bool)
    for segment_index, fuzzy in ((table, max_distance == 3), (table + 1, True)):
        bit_offset, width = _SEGMENTS[segment_index % len(_SEGMENTS)]
        key_part = (fingerprints >> bit_offset) & (2**width - 1)
        if fuzzy:
            rows, key_part, is_nearest = decoder.nearby(key_part)
            fingerprints = fingerprints[rows]
            keys = keys[rows]
            nearest = nearest[rows] & is_nearest
        keys = keys << golay.WORD_BITS | key_part
    return pa.record_batch({"bucket": keys, "a": fingerprints, "nearest": nearest})


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    shingles, rows = _extract_shingles(pc.ascii_lower(texts), shingle_words)
    hash_bytes = hash_strings(shingles, _SEED).view(np.uint8).reshape(-1, 8)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    votes = [
        np.bincount(rows * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hash_bytes.T
    ]
    majority = 2 * np.hstack(votes) > np.bincount(rows, minlength=len(texts))[:, None]
    return pa.array(np.packbits(majority, axis=1).view(np.int64).ravel())


def _extract_shingles(texts: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return all word shingles and the source row index of each."""
    words, rows = split_words(texts)
    starts = np.flatnonzero(
        rows[length - 1 :] == rows[: max(len(rows) - length + 1, 0)]
    )
    shingles = pc.binary_join_element_wise(
        *(words.take(starts + i) for i in range(length)), " "
    )
    word_counts = np.bincount(rows, minlength=len(texts))
    short_rows = np.flatnonzero((word_counts > 0) & (word_counts < length))
    short_shingles = pc.binary_join(
        to_ragged_lists(rows, words, len(texts)).take(short_rows), " "
    )
    return pa.concat_arrays([shingles, short_shingles]), np.concatenate(
        [rows[starts], short_rows]
    )
