"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import sanitize_text
from tidewatch.llm.sampling import bounded_sample


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margins))


def prior_margin(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed to stay finite for single-class or empty input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label``. Values other than 0 and 1 are ignored, and a document with both is
    labelled 1. The size limit allows the labels to be broadcast, so only the sampled texts are shuffled.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    sampled = bounded_sample(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")),
        "doc_id",
        max_documents,
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(
        F.broadcast(sampled), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max(sanitize_text()).alias("text"))
