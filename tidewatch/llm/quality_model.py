"""Document quality classifier that uses attention pooling over all of a document's passages.

Labels are document-level, so this is multiple-instance learning: each passage is encoded, gated attention
weights the passages within a document, and their weighted sum is scored. A single low-quality passage can therefore
determine the score of a long document, whereas mean pooling would dilute it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.attention import GatedAttention
from tidewatch.llm.batches import (
    TokenizedWords,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_binary,
    run_starts,
    chunk_text_batches,
    unpack_binary,
)
from tidewatch.llm.columns import sanitize_text
from tidewatch.llm.labelled import sample_labelled_documents, sigmoid
from tidewatch.session import scratch_tables

PASSAGE_WORDS = 48
MAX_TRAINING_DOCUMENTS = 10_000
MAX_TRAINING_PASSAGES = 200_000

# Character classes whose byte frequencies are passage features. All unlisted bytes fall into one extra class.
_CHAR_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_CHAR_CLASSES)
                if chr(byte) in members
            ),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's row offset into it.

    Texts are split evenly into passages of at most :data:`PASSAGE_WORDS` words. A text with no words is one passage.
    """
    (data, text_offsets), words = unpack_binary(texts), TokenizedWords.of(texts)
    word_counts = np.diff(words.offsets)
    offsets = lengths_to_offsets(np.maximum(-(-word_counts // PASSAGE_WORDS), 1))
    text_idx = offsets_to_parent_indices(offsets)
    n_passages = offsets[-1]
    first_word = (
        words.offsets[text_idx]
        + (np.arange(n_passages) - offsets[text_idx])
        * word_counts[text_idx]
        // np.diff(offsets)[text_idx]
    )
    first_byte = np.append(words.starts, len(data))[first_word]
    first_byte[offsets[:-1]] = text_offsets[:-1]

    n_classes = len(_CHAR_CLASSES) + 1
    byte_lengths = np.diff(first_byte, append=len(data))
    bin_idx = np.repeat(np.arange(n_passages) * n_classes, byte_lengths)
    bin_idx += _CHAR_CLASS_BY_BYTE[data]
    class_freqs = (
        np.bincount(bin_idx, minlength=n_passages * n_classes).reshape(
            n_passages, n_classes
        )
        / np.maximum(byte_lengths, 1)[:, None]
    )

    codes = words.codes
    passage_idx = offsets_to_parent_indices(np.append(first_word, len(codes))).astype(
        np.int64
    )
    words_per_passage = np.bincount(passage_idx, minlength=n_passages)

    def average_per_word(
        passage_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(passage_indices, weights, n_passages) / np.maximum(
            words_per_passage, 1
        )

    passage_word_keys = passage_idx << 32 | codes
    sorted_keys = np.sort(passage_word_keys)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[codes]
    shape_predicates = (pc.utf8_is_alpha, pc.utf8_is_upper, pc.utf8_is_title)
    word_features = [
        words_per_passage / PASSAGE_WORDS,
        np.log1p(average_per_word(passage_idx, word_lengths)),
        average_per_word(passage_idx[word_lengths <= 3]),
        average_per_word(passage_idx[word_lengths >= 15]),
        average_per_word(sorted_keys[run_starts(sorted_keys)] >> 32),
        *(
            average_per_word(
                passage_idx[lag:][passage_word_keys[lag:] == passage_word_keys[:-lag]]
            )
            for lag in (1, 2, 3)
        ),
        *(
            average_per_word(
                passage_idx[
                    predicate(words.distinct).to_numpy(zero_copy_only=False)[codes]
                ]
            )
            for predicate in shape_predicates
        ),
    ]
    return (
        np.column_stack([np.sqrt(class_freqs), *word_features]).astype(np.float32),
        offsets,
    )


def _build_feature_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches):
        features, offsets = extract_passage_features(chunk["text"])
        bag_columns = {
            "passages": np.diff(offsets),
            "features": pack_binary(features.ravel(), offsets * features.shape[1]),
        }
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "label": chunk["label"], **bag_columns}
        )


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size attention network, with the mean and scale used to standardize its input features."""

    network: GatedAttention
    centre: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
        max_passages: int = MAX_TRAINING_PASSAGES,
    ) -> QualityModel:
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

        The sample has at most ``max_documents`` whole documents and ``max_passages`` passages in total. Spark extracts
        the passage features on which the network is fitted. With no training examples, every score is 0.5.
        """
        with scratch_tables(docs.sparkSession) as materialize:
            sample_df = sample_labelled_documents(docs, labels, max_documents)
            bags_df = materialize(
                sample_df.mapInArrow(
                    _build_feature_bags,
                    "doc_id bigint, label int, passages bigint, features binary",
                )
            )
            running_total = F.sum("passages").over(
                Window.orderBy(F.xxhash64("doc_id"), "doc_id")
            )
            totals_df = bags_df.filter(F.col("passages") <= max_passages).select(
                "doc_id", running_total.alias("so_far")
            )
            train_df = bags_df.join(
                F.broadcast(totals_df.filter(F.col("so_far") <= max_passages)),
                "doc_id",
                "left_semi",
            )
            table = train_df.toArrow().sort_by("doc_id")

        n_features = extract_passage_features(pa.array([""]))[0].shape[1]
        features = unpack_binary(table["features"], np.float32)[0].reshape(
            -1, n_features
        )
        scaler_input = (
            features if len(features) else np.zeros((1, n_features), np.float32)
        )
        # The lower bound on the scale prevents a feature that was rare in training from dominating the others.
        mean = scaler_input.mean(axis=0)
        scale = scaler_input.std(axis=0) + 0.05
        offsets = lengths_to_offsets(table["passages"].to_numpy())
        targets = table["label"].to_numpy()
        return cls(
            GatedAttention.fit((features - mean) / scale, offsets, targets), mean, scale
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` (probability that its full ``text`` has label 1) and ``n_passages``.

        ``top_passage`` is the 0-based index of the passage with the highest attention weight; ties go to the first.
        Scores depend only on the text, with null treated as empty. Duplicate rows are kept; other columns are dropped.
        """
        network = self.network
        mean = self.centre
        scale = self.scale

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_text_batches(batches):
                features, offsets = extract_passage_features(chunk["text"])
                output = network.forward((features - mean) / scale, offsets)
                top_passage = (
                    np.lexsort((-output.attention, offsets_to_parent_indices(offsets)))[
                        offsets[:-1]
                    ]
                    - offsets[:-1]
                )
                # Round off floating-point noise: matrix products vary slightly with a row's position in the chunk.
                columns = [
                    chunk["doc_id"],
                    sigmoid(output.margins).round(12),
                    np.diff(offsets),
                    top_passage,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "score", "n_passages", "top_passage"]
                )

        texts_df = docs.select(
            F.col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        return texts_df.mapInArrow(
            score_batches,
            "doc_id bigint, score double, n_passages bigint, top_passage bigint",
        )
