"""Toxicity scoring with calibrated gradient-boosted trees over dense features of the full text.

Features include lexicon term densities, their proximity to second-person pronouns, and rates of uppercase words,
punctuation and obfuscated spelling. Apart from a few English insults, the lexicon of words and prefixes is
learned from the labels, so it covers any language in the corpus. Training features use out-of-fold lexicon
weights; otherwise target leakage would make the trees rely too heavily on the lexicon.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.batches import (
    TokenizedWords,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_binary,
    run_starts,
    chunk_text_batches,
    unpack_binary,
)
from tidewatch.llm.boosting import CalibratedTrees
from tidewatch.llm.columns import sanitize_text
from tidewatch.llm.labelled import sample_labelled_documents
from tidewatch.llm.shingles import compute_shingle_sets
from tidewatch.session import scratch_tables

MAX_TRAINING_DOCUMENTS = 20_000
MAX_TERMS = 20_000
FOLDS = 5
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Learned term weights range from 0 (no more common in toxic documents) to 1 (certain to occur only in toxic ones).
WEIGHT_TIERS = (0.15, 0.3, 0.45, 0.6, 0.8)
NEARBY_WORDS = 4

# Common English insults and swear words.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "disgusting",
    "dumb",
    "fool",
    "fuck",
    "fucking",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "shit",
    "stupid",
    "ugly",
    "worthless",
)
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "u",
    "ur",
    "tu",
    "toi",
    "vous",
    "du",
    "dich",
    "dir",
    "tú",
    "usted",
    "vosotros",
)
# Digits and symbols used as substitutes for letters.
LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")

_OBFUSCATION_PATTERN = r"\pL[0-9@$*#!|_]+\pL|(\pL[.*_-]){3}"
_BYTE_CLASSES = {"shouts": b"!?", "punctuation": b"\"#$%&'()*+,-./:;<=>@[\\]^_`{|}~"}


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, decode leetspeak, and remove any remaining non-letter characters."""
    data, offsets = unpack_binary(pc.utf8_lower(pc.ascii_rtrim(words, "$@.,!?")))
    decoded = pack_binary(
        np.frombuffer(data.tobytes().translate(LEETSPEAK_TABLE), np.uint8), offsets
    ).view(pa.string())
    return pc.replace_substring_regex(decoded, r"[^\pL\pM]+", "")


def _generate_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words with a trailing space, then their prefixes of each stem length (null if a word is too short)."""
    yield pc.binary_join_element_wise(words, "", " ")
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(words, 0, length),
            None,
        )


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Lexicon:
    """Learned ``terms`` and their ``weights``. Column ``k`` holds out fold ``k``; the last column uses all folds."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, normalized_words: pa.Array) -> np.ndarray:
        """Return the maximum weight among each word's terms, for each weight column."""
        weights = np.zeros((len(normalized_words), FOLDS + 1), np.float32)
        for terms in _generate_terms(normalized_words):
            term_ids = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
            matched = np.flatnonzero(term_ids >= 0)
            weights[matched] = np.maximum(
                weights[matched], self.weights[term_ids[matched]]
            )
        return weights


def extract_dense_features(
    texts: pa.Array, lexicon: Lexicon, folds: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute named features for each text, using the lexicon weight column selected by ``folds``.

    All features are 0 for a text with no words.
    """
    words = TokenizedWords.of(texts)
    doc_indices = offsets_to_parent_indices(words.offsets)
    word_counts = np.diff(words.offsets)
    normalized_words = _normalize_words(words.distinct)

    def find_positions(vocab_mask: pa.Array) -> np.ndarray:
        return np.flatnonzero(_to_numpy_mask(vocab_mask)[words.codes])

    def compute_rate(positions: np.ndarray) -> np.ndarray:
        return np.bincount(
            doc_indices[positions], minlength=len(word_counts)
        ) / np.maximum(word_counts, 1)

    def sum_per_doc(vocab_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(vocab_values[words.codes])[words.offsets])

    weights = lexicon.weigh(normalized_words)[words.codes, folds[doc_indices]]
    lexicon_hits = np.flatnonzero(weights >= WEIGHT_TIERS[0])
    insult_hits, pronoun_hits = (
        find_positions(pc.is_in(normalized_words, pa.array(terms)))
        for terms in (INSULTS, SECOND_PERSON)
    )
    max_weights = np.zeros(len(word_counts))
    np.maximum.at(max_weights, doc_indices[lexicon_hits], weights[lexicon_hits])

    # Add a gap between texts so that proximity matches cannot cross a document boundary.
    toxic_hits = np.union1d(
        insult_hits, lexicon_hits[weights[lexicon_hits] >= WEIGHT_TIERS[1]]
    )
    toxic_pos, pronoun_pos = (
        hits + doc_indices[hits] * NEARBY_WORDS for hits in (toxic_hits, pronoun_hits)
    )
    is_near_pronoun = np.searchsorted(
        pronoun_pos, toxic_pos + NEARBY_WORDS + 1
    ) > np.searchsorted(pronoun_pos, toxic_pos - NEARBY_WORDS)
    obfuscation_hits = find_positions(
        pc.match_substring_regex(words.distinct, _OBFUSCATION_PATTERN)
    )

    data, offsets = unpack_binary(words.distinct)
    byte_counts = np.maximum(sum_per_doc(np.diff(offsets)), 1)
    symbol_counts = {
        name: np.diff(lengths_to_offsets(np.isin(data, list(symbols)))[offsets])
        for name, symbols in _BYTE_CLASSES.items()
    }
    return {
        "log_words": np.log1p(word_counts),
        "insult_density": compute_rate(insult_hits),
        **{
            f"lexicon_density_{tier}": compute_rate(
                lexicon_hits[weights[lexicon_hits] >= tier]
            )
            for tier in WEIGHT_TIERS
        },
        "weighted_density": np.bincount(
            doc_indices[lexicon_hits], weights[lexicon_hits] ** 3, len(word_counts)
        )
        / np.maximum(word_counts, 1),
        "strongest_term": max_weights,
        "second_person_rate": compute_rate(pronoun_hits),
        "addressed_density": compute_rate(toxic_hits[is_near_pronoun]),
        "capitals_rate": compute_rate(find_positions(pc.utf8_is_upper(words.distinct))),
        **{
            f"{name}_rate": sum_per_doc(counts) / byte_counts
            for name, counts in symbol_counts.items()
        },
        "obfuscation_rate": compute_rate(obfuscation_hits),
        "obfuscated_density": compute_rate(
            np.intersect1d(obfuscation_hits, toxic_hits)
        ),
    }


def _build_feature_matrix(
    texts: pa.Array, lexicon: Lexicon, folds: np.ndarray
) -> np.ndarray:
    return np.column_stack(list(extract_dense_features(texts, lexicon, folds).values()))


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Keep one ``text`` per ``label`` and minimum shingle hash (MinHash), and assign it a ``fold``.

    Duplicates would make every word they contain look predictive.
    """

    def add_min_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            keys, offsets = compute_shingle_sets(chunk["text"], width=5)
            min_hashes = np.append(keys.view(np.int64), 0)[offsets[:-1]]
            yield chunk.append_column(
                "family", pa.array(np.where(np.diff(offsets) > 0, min_hashes, 0))
            )

    hashed_df = sample_df.select("label", "text").mapInArrow(
        add_min_hash, "label int, text string, family bigint"
    )
    deduplicated_df = hashed_df.groupBy("family", "label").agg(
        F.min("text").alias("text")
    )
    return deduplicated_df.select(
        "text", "label", F.pmod("family", FOLDS).cast("int").alias("fold")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency by fold and label, for each chunk."""
    for chunk in chunk_text_batches(batches):
        words = TokenizedWords.of(chunk["text"])
        doc_indices = offsets_to_parent_indices(words.offsets)
        cell_ids = 2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()
        for terms in _generate_terms(_normalize_words(words.distinct)):
            encoded = terms.dictionary_encode()
            term_ids = (
                encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[words.codes]
            )
            term_doc_keys = np.sort(
                (term_ids * len(chunk) + doc_indices)[term_ids >= 0]
            )
            term_ids, term_doc_indices = np.divmod(
                term_doc_keys[run_starts(term_doc_keys)], len(chunk)
            )
            num_terms = len(encoded.dictionary)
            counts = np.bincount(
                cell_ids[term_doc_indices].astype(np.int64) * num_terms + term_ids,
                minlength=2 * FOLDS * num_terms,
            )
            names = ["term", *(f"cell_{i}" for i in range(2 * FOLDS))]
            yield pa.record_batch(
                [encoded.dictionary, *counts.reshape(2 * FOLDS, num_terms)], names
            )


def _term_weight(n_toxic: Column, n_clean: Column, base_rate: float) -> Column:
    """Return how far the Wilson lower bound (z = 2) on a term's toxic rate exceeds ``base_rate``, scaled to [0, 1]."""
    lower_bound = (
        n_toxic + 2 - 2 * F.sqrt(F.try_divide(n_toxic * n_clean, n_toxic + n_clean) + 1)
    ) / (n_toxic + n_clean + 4)
    return F.greatest((lower_bound - base_rate) / (1 - base_rate), F.lit(0.0))


def _learn_lexicon(sample_df: DataFrame) -> Lexicon:
    base_rate = sample_df.select(
        (F.count_if(F.col("label") == 1) + 0.5) / (F.count("*") + 1)
    ).first()[0]
    count_cols = [f"cell_{i}" for i in range(2 * FOLDS)]
    counts_df = sample_df.mapInArrow(
        _count_terms,
        ", ".join(["term string", *(f"{name} bigint" for name in count_cols)]),
    )

    def compute_out_of_fold_weight(held_out_fold: int) -> Column:
        train_folds = [fold for fold in range(FOLDS) if fold != held_out_fold]
        n_clean, n_toxic = (
            sum(F.sum(count_cols[2 * fold + label]) for fold in train_folds)
            for label in (0, 1)
        )
        return _term_weight(n_toxic, n_clean, base_rate)

    weights_df = counts_df.groupBy("term").agg(
        F.array(*map(compute_out_of_fold_weight, range(FOLDS + 1))).alias("weights")
    )
    max_weight = F.array_max("weights")
    top_terms = (
        weights_df.filter(max_weight >= WEIGHT_TIERS[0])
        .orderBy(max_weight.desc(), "term")
        .limit(MAX_TERMS)
        .collect()
    )
    weights = np.array([row.weights for row in top_terms], np.float32).reshape(
        -1, FOLDS + 1
    )
    return Lexicon(pa.array([row.term for row in top_terms], pa.string()), weights)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of at most :data:`MAX_TERMS` terms and a fixed number of trees, small enough for a task closure."""

    lexicon: Lexicon
    trees: CalibratedTrees

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
    ) -> ToxicityModel:
        """Train on at most ``max_documents`` documents labelled 0 or 1 in ``labels_df`` (``doc_id``, ``label``).

        Spark counts the terms and computes the features; the trees are fitted on one feature vector per document.
        With no toxic examples all scores are near 0, and with no clean examples they are near 1.
        """
        with scratch_tables(docs_df.sparkSession) as materialize:
            sample_df = materialize(
                _drop_near_duplicates(
                    sample_labelled_documents(docs_df, labels_df, max_documents)
                )
            )
            lexicon = _learn_lexicon(sample_df)

            def build_training_rows(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for chunk in chunk_text_batches(batches):
                    folds = chunk["fold"].to_numpy()
                    labels = chunk["label"].to_numpy()
                    rows = np.column_stack(
                        [
                            folds,
                            labels,
                            _build_feature_matrix(chunk["text"], lexicon, folds),
                        ]
                    )
                    yield pa.record_batch(
                        {
                            "row": pack_binary(
                                rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1]
                            )
                        }
                    )

            flat_values = unpack_binary(
                sample_df.mapInArrow(build_training_rows, "row binary").toArrow()[
                    "row"
                ],
                np.float64,
            )[0]
        rows = flat_values.reshape(
            -1,
            2 + len(extract_dense_features(pa.array([""]), lexicon, np.zeros(1, int))),
        )
        rows = rows[np.lexsort(rows.T)]
        return cls(
            lexicon,
            CalibratedTrees.fit(rows[:, 2:], rows[:, 1], rows[:, 0].astype(int)),
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its full ``text`` is toxic.

        The score depends only on the text, with null treated as empty. Duplicate rows are preserved, and other
        columns are dropped.
        """
        lexicon, trees = self.lexicon, self.trees

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_text_batches(batches):
                features = _build_feature_matrix(
                    chunk["text"], lexicon, np.full(len(chunk), FOLDS)
                )
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "score": trees.probabilities(features)}
                )

        texts_df = docs_df.select(
            F.col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        return texts_df.mapInArrow(score_batches, "doc_id bigint, score double")
