import numpy as np
import pyarrow as pa
import pytest
from tests.support.compare import collect_rows
from trendlearn.llm import queries
from trendlearn.llm.network import fit_temperature, fit_network
from trendlearn.llm.quality import train_classifier
from trendlearn.llm.tables import read_table


def test_held_out_accuracy(spark, small_dir):
    scores_df = queries.quality_scores(spark, small_dir).filter("held_out")
    labeled_df = scores_df.join(read_table(spark, small_dir, "labels"), "doc_id")
    keep_rate_by_label = dict(
        collect_rows(labeled_df.groupBy("quality").avg("predicted"))
    )
    assert keep_rate_by_label[1] >= 0.97 and keep_rate_by_label[0] <= 0.2


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    network = fit_network(features[:2000], labels[:2000])
    assert (
        np.mean((network.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)
