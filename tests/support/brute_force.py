"""Brute-force reference implementations of the numeric queries, independent of the library."""

import re
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq


class Images(NamedTuple):
    """Image samples sorted by id."""

    ids: list
    labels: list
    vectors: np.ndarray

    def projected(self, loadings):
        vectors = [(vector[:, None] * loadings).sum(axis=0) for vector in self.vectors]
        return self._replace(vectors=np.array(vectors))

    def clamped(self):
        return self._replace(vectors=self.vectors.clip(min=0))

    def labeled(self):
        return images_from_rows(row for row in zip(*self) if row[1] is not None)


def images_from_rows(rows):
    ids, labels, vectors = zip(*sorted(rows, key=lambda row: row[0]))
    return Images(list(ids), list(labels), np.array(vectors, float))


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def is_valid_image(pixels):
    return (
        pixels is not None
        and len(pixels) == 784
        and all(p in range(256) for p in pixels)
    )


def read_table_images(data_dir, table_name, any_label=False):
    return images_from_rows(
        (row["sample_id"], row["label"], row["pixels"])
        for row in read_table_rows(data_dir, table_name)
        if is_valid_image(row["pixels"]) and (any_label or row["label"] in range(10))
    )


def load_train_test(data_dir, dimension=None):
    train = read_table_images(data_dir, "digit_train")
    test = read_table_images(data_dir, "digit_test")
    return apply_pca(train, test, dimension) if dimension else (train, test)


def apply_pca(train, test, dimension):
    _, loadings = components(train.vectors, dimension)
    return train.projected(loadings), test.projected(loadings)


def parse_int_fields(line):
    return [
        int(field) if re.fullmatch("[0-9]+", field) else None
        for field in line.split(",")
    ]


def read_labeled_line_images(data_dir, dataset):
    rows = [
        row
        for row in read_table_rows(data_dir, "digit_lines")
        if row["dataset"] == dataset
    ]
    return images_from_rows(
        ((row["file_id"], row["byte_offset"]), label, pixels)
        for row in rows
        for label, *pixels in [parse_int_fields(row["line"])]
        if label in range(10) and is_valid_image(pixels)
    )


def read_split_line_images(data_dir, dataset):
    """Return all valid images in a dataset, using None for invalid or missing labels."""
    labels = {}
    for position, row in read_lines_by_position(data_dir, "label_lines").items():
        fields = parse_int_fields(row["line"])
        labels[position] = (
            fields[0] if len(fields) == 1 and fields[0] in range(10) else None
        )
    return images_from_rows(
        (position, labels.get(position), parse_int_fields(row["line"]))
        for position, row in read_lines_by_position(data_dir, "pixel_lines").items()
        if row["dataset"] == dataset and is_valid_image(parse_int_fields(row["line"]))
    )


def read_lines_by_position(data_dir, table_name):
    rows_by_file = defaultdict(list)
    for row in sorted(
        read_table_rows(data_dir, table_name), key=lambda row: row["byte_offset"]
    ):
        rows_by_file[row["file_id"]].append(row)
    return {
        (file_id, i): row
        for file_id, rows in rows_by_file.items()
        for i, row in enumerate(rows)
    }


def components(vectors, dimension):
    """Compute PCA via SVD and return all explained variances and the leading loadings."""
    _, singular_values, vt = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    loadings = [row * np.sign(row[np.abs(row).argmax()]) for row in vt[:dimension]]
    return singular_values**2 / (len(vectors) - 1), np.array(loadings).T


def sort_by_distance(train, vector):
    """Return all training samples as ``(distance, id, label)``, nearest first."""
    distances = np.sqrt(((train.vectors - vector) ** 2).sum(axis=1))
    return sorted(zip(distances.tolist(), train.ids, train.labels))


def majority_vote(neighbors):
    """Return the most common label and its count. ``Counter`` breaks ties by first occurrence."""
    return Counter(label for _, _, label in neighbors).most_common(1)[0]


def knn_predictions(train, test, k=5):
    return [
        majority_vote(sort_by_distance(train, vector)[:k])[0] for vector in test.vectors
    ]


def naive_bayes_predictions(train, test, smoothing=1.0):
    labels = sorted(set(train.labels))
    scores = []
    for label in labels:
        class_vectors = train.vectors[np.array(train.labels) == label]
        prior = (len(class_vectors) + smoothing) / (
            len(train.ids) + smoothing * len(labels)
        )
        feature_counts = class_vectors.sum(axis=0) + smoothing
        scores.append(
            np.log(prior) + test.vectors @ np.log(feature_counts / feature_counts.sum())
        )
    return [labels[best_index] for best_index in np.argmax(scores, axis=0)]


def accuracy_row(labels, predictions):
    num_correct = sum(
        label == prediction for label, prediction in zip(labels, predictions)
    )
    return len(labels), num_correct, num_correct / len(labels)


def class_scores(labels, predictions, label):
    """Return tp, fp, fn, tn, precision, recall and F1 for one class."""
    confusion = Counter(
        (actual == label, pred == label) for actual, pred in zip(labels, predictions)
    )
    tp = confusion[1, 1]
    fp = confusion[0, 1]
    fn = confusion[1, 0]
    tn = confusion[0, 0]
    ratios = (tp, tp + fp), (tp, tp + fn), (2 * tp, 2 * tp + fp + fn)
    return tp, fp, fn, tn, *(numer / denom if denom else 0.0 for numer, denom in ratios)


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def log_loss(train, weights):
    true_class_probs = softmax(train.vectors @ weights.T)[
        np.arange(len(train.ids)), train.labels
    ]
    return -np.log(true_class_probs.clip(min=1e-300)).mean()


def minimize_log_loss(train):
    """Approximate the minimum logistic regression loss using damped Newton steps."""
    train = train._replace(vectors=train.vectors / np.abs(train.vectors).max())
    features = train.vectors
    one_hot_labels = np.eye(10)[train.labels]
    weights = np.zeros((10, features.shape[1]))
    for _ in range(25):
        probs = softmax(features @ weights.T)
        weighted = (probs[:, :, None] * features[:, None, :]).reshape(len(features), -1)
        block_diag_mask = np.kron(np.eye(10), np.ones((features.shape[1],) * 2))
        hessian = (
            block_diag_mask * np.tile(weighted.T @ features, 10) - weighted.T @ weighted
        )
        gradient = ((probs - one_hot_labels).T @ features).ravel()
        step = np.linalg.solve(hessian + 1e-8 * np.eye(len(hessian)), gradient).reshape(
            10, -1
        )
        candidates = [
            weights - step * step_size for step_size in (0, 0.01, 0.1, 0.25, 0.5, 1)
        ]
        weights = min(candidates, key=lambda candidate: log_loss(train, candidate))
    return log_loss(train, weights)
