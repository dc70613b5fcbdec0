import hashlib
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.support.brute_force import read_table_rows
from tests.support.compare import assert_same_rows
from trendlearn.llm import byte_bpe, queries
from trendlearn.llm.perfect_hash import PerfectHash


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return tiktoken.Encoding(
        "expected",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def encode_token_ids(vocabulary, texts):
    chunks = vocabulary.encode(pa.array(texts, pa.string()))
    return [ids for _, chunk in chunks for ids in chunk.to_pylist()]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x7FF)) | st.text("ab '\n\x1c\x85 s1😀"),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken(vocabulary, expected_ids, texts):
    assert encode_token_ids(vocabulary, texts) == [expected_ids(text) for text in texts]


def test_pretokenization_matches_tiktoken_for_all_letters_and_digits(
    vocabulary, expected_ids
):
    # After a letter or digit, 's is one pre-token. Other symbols are grouped with the apostrophe.
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [f"{character}'s" for character in characters]
    actual = encode_token_ids(vocabulary, texts)
    assert [text for text, ids in zip(texts, actual) if ids != expected_ids(text)] == []


def test_exact_vocabulary_match_is_used_even_if_unreachable_by_merges():
    ranks = {bytes([value]): value for value in range(256)} | {b"xyz": 300, b"aa": 301}
    actual = encode_token_ids(byte_bpe.Vocabulary(ranks), ["xyz", "xyzz", "aaa"])
    assert actual == [[300], list(b"xyzz"), [301, ord("a")]]


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    cases = [(0, None), (1, [64, None]), (2, [64, 50256]), (3, [-1]), (4, [64, 65])]
    df = spark.createDataFrame(cases, "case int, token_ids array<int>").coalesce(1)
    decoded_df = byte_bpe.decode(df, vocabulary).drop("token_ids")
    assert_same_rows(
        decoded_df, [(0, b""), (1, None), (2, None), (3, None), (4, b"ab")]
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 256, 1024, 5001])
def test_perfect_hash_is_minimal(size):
    keys = np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(size))
