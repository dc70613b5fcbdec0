"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists character n-grams by descending frequency. Each text is assigned the language whose
profile has the smallest out-of-place distance from its own. The n-grams are one to three characters
long and come from lower-cased runs of letters, padded with a space on each side.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlearn.kernels.arrays import index_within_run, slices
from trendlearn.llm.texts import chunk_slices, map_texts, sanitize_text, run_starts
from trendlearn.operators.distribution import broadcast_model

UNDETERMINED = "und"

# A key packs four 16-bit fields: a group id followed by the n-gram's symbols, padded with zeros.
_GRAM_BITS = 48
_GRAM_MASK = 2**_GRAM_BITS - 1
_BLANK = ord(" ")
_SURROGATES = range(0xD800, 0xE000)
_WINDOWS_PER_BATCH = 2**20

_PROFILE_SCHEMA = "lang string, gram bigint, place int, profile_size int"


@dataclass(frozen=True)
class LanguageProfiles:
    """The rank of each known n-gram in each language.

    ``ranks`` has a row for each of the sorted ``languages`` and a column for each of the sorted
    ``grams``. An n-gram missing from a profile has rank -1 in that row. Column 0 represents all
    n-grams that appear in no profile.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    profile_size: int

    @classmethod
    def from_entries(cls, entries: pa.Table, profile_size: int) -> Self:
        """Build the profiles from rows of ``lang``, ``gram`` and ``place`` (the 1-based rank)."""
        languages, rows = np.unique(entries["lang"].to_numpy(), return_inverse=True)
        grams = np.union1d([0], entries["gram"].to_numpy())
        ranks = np.full((len(languages), len(grams)), -1, np.int32)
        ranks[rows, np.searchsorted(grams, entries["gram"])] = (
            entries["place"].to_numpy() - 1
        )
        return cls(languages.tolist(), grams, ranks, profile_size)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load profiles written by :meth:`save`."""
        entries = spark.read.schema(_PROFILE_SCHEMA).parquet(path).toArrow()
        return cls.from_entries(
            entries, max(entries["profile_size"].to_pylist(), default=1)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row for each n-gram of each profile to ``path``, which must not exist."""
        rows, columns = np.nonzero(self.ranks >= 0)
        entries = pa.table(
            {
                "lang": pa.array(self.languages, pa.string()).take(rows),
                "gram": self.grams[columns],
                "place": self.ranks[rows, columns] + 1,
                "profile_size": np.full(len(rows), self.profile_size),
            }
        )
        spark.createDataFrame(entries, _PROFILE_SCHEMA).coalesce(1).write.parquet(path)

    def identify(self, documents: DataFrame, text_profile_size: int = 300) -> DataFrame:
        """Add ``lang_pred`` and ``score`` based on the full ``text``, without a shuffle.

        The score is 1 minus the ratio of the out-of-place distance to its maximum possible value.
        Ties go to the first language by name. Text that is null or has no letters gets ``und`` and
        0, as does all text if there are no profiles. Rows are classified independently, so
        duplicates are preserved and empty input gives empty output. Other columns are preserved
        unless they share a name with an output column.
        """
        profiles_bc = broadcast_model(documents.sparkSession, self)
        size = min(text_profile_size, self.profile_size)
        prediction = map_texts(
            lambda texts: profiles_bc.value.nearest(texts, size),
            "lang_pred string, score double",
        )
        return documents.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )

    def nearest(self, texts: pa.Array, text_profile_size: int) -> pa.StructArray:
        """Return the nearest language and its score for each text in a chunk."""
        rows, grams, ranks = _text_profiles(texts, text_profile_size)
        columns = np.searchsorted(self.grams, grams, side="right") - 1
        columns[self.grams[columns] != grams] = 0
        max_distance = np.bincount(rows, minlength=len(texts)) * self.profile_size

        predictions = np.full(len(texts), UNDETERMINED, object)
        best_distance = np.full(len(texts), np.inf)
        for language, language_ranks in zip(self.languages, self.ranks):
            expected = language_ranks[columns]
            out_of_place = np.where(
                expected < 0, self.profile_size, np.abs(expected - ranks)
            )
            distance = np.bincount(rows, out_of_place, len(texts))
            is_closer = (distance < best_distance) & (max_distance > 0)
            predictions[is_closer], best_distance[is_closer] = (
                language,
                distance[is_closer],
            )
        scores = np.maximum(1 - best_distance / np.maximum(max_distance, 1), 0)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def fit_profiles(
    documents: DataFrame, profile_size: int = 1000, max_languages: int = 500
) -> LanguageProfiles:
    """Build a profile for each ``lang`` by ranking the n-grams across all of its ``text``.

    Rows with a null in either column are ignored; duplicates are counted each time. Frequency ties
    are broken by the n-gram's characters. Counts are pre-aggregated within each task, so a dominant
    language does not cause skew. Only the profiles are collected to the driver. Raises
    ``ValueError`` if there are more than ``max_languages`` languages.
    """
    by_frequency = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    entries = (
        documents.select("lang", sanitize_text().alias("text"))
        .dropna()
        .mapInArrow(_count_by_language, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("place", F.row_number().over(by_frequency))
        .filter(F.col("place") <= profile_size)
        .limit(max_languages * profile_size + 1)
        .toArrow()
    )
    if len(entries["lang"].unique()) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages")
    return LanguageProfiles.from_entries(entries, profile_size)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            languages = batch["lang"][chunk].dictionary_encode()
            keys, counts = _count_ngrams(
                batch["text"][chunk], languages.indices.to_numpy()
            )
            names = languages.dictionary.take(keys >> _GRAM_BITS)
            yield pa.record_batch(
                {"lang": names, "gram": keys & _GRAM_MASK, "count": counts}
            )


def _text_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, n-gram and rank of each text's top n-grams; ties go to shorter n-grams."""
    keys, counts = _count_ngrams(texts, np.arange(len(texts)))
    keys = keys[np.argsort((keys | _GRAM_MASK) - counts, kind="stable")]
    ranks = index_within_run(keys >> _GRAM_BITS)
    keys = keys[ranks < size]
    ranks = ranks[ranks < size]
    return keys >> _GRAM_BITS, keys & _GRAM_MASK, ranks


def _count_ngrams(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count n-grams per group of texts, deriving unigrams and bigrams from trigram prefixes."""
    padded = [f" {text}  " for text in texts.to_pylist()]
    joined = "".join(padded)
    group_ids = np.repeat(groups.astype(np.uint16), list(map(len, padded)))
    partial_counts = [
        _count_windows(joined[batch.start : batch.stop + 2], group_ids[batch])
        for batch in slices(len(joined) - 2, _WINDOWS_PER_BATCH)
    ]
    windows, window_counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(windows, kind="stable")
    trigrams, trigram_counts = _sum_by_sorted_key(windows[order], window_counts[order])
    bigrams, bigram_counts = _sum_by_sorted_key(trigrams >> 16 << 16, trigram_counts)
    unigrams, unigram_counts = _sum_by_sorted_key(bigrams >> 32 << 32, bigram_counts)
    within_word = np.concatenate(
        [
            _is_letter(unigrams >> 32),
            _is_letter(bigrams >> 32) | _is_letter(bigrams >> 16),
            _is_letter(trigrams >> 16),
        ]
    )
    keys = np.concatenate([unigrams, bigrams, trigrams])
    counts = np.concatenate([unigram_counts, bigram_counts, trigram_counts])
    return keys[within_word], counts[within_word]


def _count_windows(text: str, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count sliding three-symbol windows, assigning each to the group of its first symbol."""
    symbols = _encode_symbols(text)
    fields = np.stack(
        [symbols[2:], symbols[1:-1], symbols[:-2], group_ids], axis=1, dtype="<u2"
    )
    return np.unique(fields.view("<i8"), return_counts=True)


def _sum_by_sorted_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(counts, starts)


def _is_letter(fields: np.ndarray) -> np.ndarray:
    return (fields & 0xFFFF) != _BLANK


def _encode_symbols(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    distinct = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct[-1] + 1, np.uint16)
    lookup[distinct] = [_encode_symbol(chr(code_point)) for code_point in distinct]
    return lookup[code_points]


def _encode_symbol(character: str) -> int:
    """Encode a character in 16 bits. Letters above U+FFFF are hashed into the surrogate range."""
    if not character.isalpha():
        return _BLANK
    code_point = ord(character.lower()[0])
    return (
        code_point
        if code_point <= 0xFFFF
        else _SURROGATES[code_point % len(_SURROGATES)]
    )
