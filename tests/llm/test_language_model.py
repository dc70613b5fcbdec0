import math
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from trendlearn.llm import packing, queries
from trendlearn.llm.language_model import fit_corpus_model, fit_mixture_weight

START, END = 0, 1


def is_training(doc_id):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 != 2


def test_em_recovers_known_mixture_weight():
    probs_a = np.array([0.7, 0.2, 0.1])
    probs_b = np.array([0.1, 0.1, 0.8])
    counts = 1e8 * (0.3 * probs_a + 0.7 * probs_b)
    assert fit_mixture_weight(probs_a / probs_b, counts) == pytest.approx(0.3, abs=1e-6)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    held_out_df = queries.language_model_scores(spark, small_dir).filter("held_out")
    base_score, score = held_out_df.agg(F.sum("base_score"), F.sum("score")).first()
    assert base_score < score < 0


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_packing_round_trips(numbers):
    values = np.array(numbers, np.uint64)
    assert packing.unpack(packing.pack(values)).tolist() == numbers
    assert packing.unpack_ascending(packing.pack_ascending(values)).tolist() == numbers
