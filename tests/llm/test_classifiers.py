import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, data_folder, to_row_tuples
from tidewatch.llm.attention import GatedAttention
from tidewatch.llm.boosting import CalibratedTrees, fit_isotonic
from tidewatch.llm.labelled import sample_labelled_documents
from tidewatch.llm.quality_model import PASSAGE_WORDS, QualityModel
from tidewatch.llm.queries import quality_scores, toxicity_scores
from tidewatch.llm.tables import SCHEMAS
from tidewatch.llm.toxicity import FOLDS, Lexicon, ToxicityModel, extract_dense_features
from tidewatch.sources.tables import table_path

LABELS_SCHEMA = "doc_id bigint, label int"
QUERIES = [(toxicity_scores, "toxic", 0.5), (quality_scores, "quality", 0.3)]


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(("query", "label", "threshold"), QUERIES)
def test_held_out_accuracy_and_recall(spark, query, label, threshold):
    scored_rows = to_row_tuples(query(spark, data_folder("sf0.1")))
    assert len(scored_rows) == len(read_table_rows("sf0.1", "documents"))
    for doc_id, is_held_out, score, prediction in scored_rows:
        assert 0 <= score <= 1 and (is_held_out, prediction) == (
            held_out(doc_id),
            score >= threshold,
        )
    predictions = {doc_id: prediction for doc_id, _, _, prediction in scored_rows}
    test_rows = [
        row for row in read_table_rows("sf0.1", "labels") if held_out(row["doc_id"])
    ]
    assert (
        np.mean([predictions[row["doc_id"]] == row[label] for row in test_rows]) >= 0.98
    )
    # Low-quality documents can be labelled toxic without containing toxic words, so recall excludes those positives.
    recall_rows = [row for row in test_rows if row["quality"] or not row[label]]
    for value in (0, 1):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]] == value
                    for row in recall_rows
                    if row[label] == value
                ]
            )
            >= 0.97
        )


@pytest.mark.parametrize(("query", "label", "threshold"), QUERIES)
def test_held_out_labels_do_not_leak_into_training(
    spark, table, tmp_path, query, label, threshold
):
    labels = [
        row | {label: row[label] ^ held_out(row["doc_id"])}
        for row in read_table_rows("sf0.001", "labels")
    ]
    docs = [
        row | {"lang": None, "source": None}
        for row in read_table_rows("sf0.001", "documents")
    ]
    for name, rows in {"labels": labels, "documents": docs}.items():
        table(SCHEMAS[name], [tuple(row.values()) for row in rows]).write.parquet(
            table_path(str(tmp_path), name)
        )
    assert_same_rows(query(spark, str(tmp_path)), query(spark, data_folder("sf0.001")))


@pytest.mark.parametrize("model", [ToxicityModel, QualityModel])
@pytest.mark.parametrize(
    "labels",
    [[], [(3, 1)], [(0, 0), (1, 1), (3, None), (None, 1), (7, 0), (7, 1), (99, 0)]],
)
def test_edge_case_rows_and_few_labels_produce_valid_probabilities(
    table, model, labels
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    docs_df = table(
        f"{DOCS_SCHEMA}, label string, score string", [(*row, "x", "y") for row in rows]
    )
    fitted_model = model.fit(docs_df, table(LABELS_SCHEMA, labels))
    scored_rows = to_row_tuples(fitted_model.score(docs_df).select("doc_id", "score"))
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[0] == scores[1] and scores[3] == scores[None]
    assert fitted_model.score(table(DOCS_SCHEMA, [])).count() == 0


def test_sample_respects_max_documents(table):
    docs_df = table(DOCS_SCHEMA, [(i, "a") for i in range(50)])
    labels_df = table(LABELS_SCHEMA, [(i, i % 2) for i in range(50)])
    assert sample_labelled_documents(docs_df, labels_df, max_documents=10).count() == 10


def test_toxicity_features_match_expected_values():
    # The insults are synthetic test data.
    texts = ["You are an 1d10t!", "idiot a b c d e you", "you", "ZORPING zorp", ""]
    lexicon = Lexicon(pa.array(["zorpi"]), np.full((1, FOLDS + 1), 0.5, np.float32))
    features = extract_dense_features(
        pa.array(texts), lexicon, np.zeros(len(texts), int)
    )
    assert features["insult_density"].tolist() == [1 / 4, 1 / 7, 0, 0, 0]
    assert (
        features["addressed_density"].tolist()
        == features["obfuscated_density"].tolist()
        == [1 / 4, 0, 0, 0, 0]
    )
    assert (
        features["lexicon_density_0.45"].tolist()
        == features["capitals_rate"].tolist()
        == [0, 0, 0, 1 / 2, 0]
    )
    assert features["shouts_rate"].tolist() == [1 / 14, 0, 0, 0, 0]


def test_isotonic_regression_pools_violators_and_ties():
    knots, rates = fit_isotonic(
        np.array([4.0, 1, 2, 3, 3, 0]), np.array([1.0, 0, 1, 0, 1, 0])
    )
    assert (knots.tolist(), rates.tolist()) == (
        [0, 1, 2, 3, 4],
        [0, 0, 2 / 3, 2 / 3, 1],
    )


def test_boosted_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    true_probs = np.where((features[:, 0] > 0.4) & (features[:, 1] < 0.6), 0.8, 0.1)
    labels = (rng.random(6000) < true_probs).astype(float)
    trees = CalibratedTrees.fit(features[:5000], labels[:5000], np.arange(5000) % 5)
    assert (
        np.abs(trees.probabilities(features[5000:]) - true_probs[5000:]).mean() < 0.04
    )


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(9, 4))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])
    network = GatedAttention.initial(4, 0.3, rng)
    network.weights["output"] += rng.normal(size=network.weights["output"].shape)

    def compute_loss(name, step):
        perturbed_network = GatedAttention(
            network.weights | {name: network.weights[name] + step}
        )
        margins = perturbed_network.forward(instances, offsets).margins
        return np.mean(np.logaddexp(0, margins) - labels * margins)

    for name, grad in network.gradient(instances, offsets, labels).items():
        step = 1e-6 * rng.normal(size=grad.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((grad * step).sum(), rel=1e-4)


def test_attention_identifies_low_quality_passage_in_long_document(table):
    def make_document(doc_id, n_passages):
        passages = [
            generate_text(PASSAGE_WORDS, 1000 * doc_id + i) for i in range(n_passages)
        ]
        if doc_id % 2 == 0:
            passages[doc_id % n_passages] = passages[doc_id % n_passages].replace(
                " ", "### "
            )
        return " ".join(passages)

    train_df = table(DOCS_SCHEMA, [(i, make_document(i, 11)) for i in range(120)])
    model = QualityModel.fit(
        train_df,
        table(LABELS_SCHEMA, [(i, i % 2) for i in range(120)]),
        max_passages=1100,
    )
    long_docs_df = table(
        DOCS_SCHEMA, [(i, make_document(i, 25)) for i in range(200, 230)]
    )
    for doc_id, score, n_passages, top_passage in to_row_tuples(
        model.score(long_docs_df)
    ):
        assert (score > 0.5, n_passages) == (doc_id % 2 == 1, 25)
        assert doc_id % 2 or top_passage == doc_id % 25
