"""The quality classifier and language identification. The junk and the languages are made up for the tests."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm import queries
from cupel.llm.language import (
    SubwordFeatures,
    fit_temperature,
    fit_threshold,
    identify_languages,
    train_language_model,
)
from cupel.llm.quality import FtrlOptimizer, WordFeatures, train_quality_model
from cupel.llm.training import sample_labels
from tests.llm.support import (
    EDGE_CASE_ROWS,
    write_corpus,
    documents,
    initial_plan,
    random_text,
)
from tests.support import assert_rows, make_df, run_sql

LABEL_SCHEMA = "doc_id bigint, label int"


def make_labeled_documents(count):
    rows = [
        (
            n,
            (
                random_text(n, 40)
                if n % 2
                else random_text(n, 40).upper().replace(" ", "!! ")
            ),
        )
        for n in range(100, 100 + count)
    ]
    return rows, [(n, n % 2) for n, _ in rows]


def random_language_text(alphabet, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(30)
    )


LANGUAGE_ROWS = [
    (n, random_language_text("abcde" if n % 2 else "üvwxé", n), "aa" if n % 2 else "uu")
    for n in range(100, 260)
]


def test_optimizer_matches_reference_ftrl_proximal():
    optimizer = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.1, l2=0.2)
    state = np.zeros((2, 4))
    examples = [(1, [0, 1], [0.6, 0.8]), (0, [1, 2], [0.1, 0.9]), (1, [0], [1.0])] * 2
    optimizer.learn(
        state,
        [
            (label, np.array(indices), np.array(values))
            for label, indices, values in examples
        ],
        0,
    )
    z, squared_grads = [0.0] * 4, [0.0] * 4
    for label, indices, values in examples:
        features = {**dict(zip(indices, values)), 3: 1.0}
        thresholded = [
            0 if abs(z_i) <= 0.1 else math.copysign(0.1, z_i) - z_i for z_i in z
        ]
        weights = [
            thresholded[i] / ((1 + squared_grads[i] ** 0.5) / 0.5 + 0.2)
            for i in range(4)
        ]
        error = (
            1 / (1 + math.exp(-sum(weights[i] * x for i, x in features.items())))
            - label
        )
        for i, x in features.items():
            z[i] += (
                error * x
                - weights[i]
                * (
                    math.sqrt(squared_grads[i] + (error * x) ** 2)
                    - squared_grads[i] ** 0.5
                )
                / 0.5
            )
            squared_grads[i] += (error * x) ** 2
    assert np.allclose(state, [z, squared_grads])


@pytest.mark.parametrize(
    "featurize", [WordFeatures(), SubwordFeatures().shares], ids=["words", "subwords"]
)
def test_features_are_independent_of_other_texts_in_batch(featurize):
    texts = ["a a", "a", "", "é b a", " ", "b"]
    offsets, indices, values = featurize(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        _, expected_indices, expected_values = featurize(pa.array([text]))
        assert (list(indices[start:end]), list(values[start:end])) == (
            list(expected_indices),
            list(expected_values),
        )


def test_label_sample_is_bounded_and_distinct(spark):
    labels = spark.range(1000).selectExpr("id AS doc_id", "1 AS label")
    sample = sample_labels(labels.union(labels.limit(100)), 50, seed=0)
    assert sample.count() == sample.distinct().count() == 50


def test_quality_model_is_independent_of_partitioning_and_scores_edge_cases(spark):
    rows, labels = make_labeled_documents(60)
    labels = make_df(
        spark,
        [*labels, labels[0], (1, 1), (6, 1), (None, 0), (2, None), (3, 7), (999, 1)],
        LABEL_SCHEMA,
    )
    models = [
        train_quality_model(
            documents(spark, rows + EDGE_CASE_ROWS, num_partitions), labels
        )
        for num_partitions in (1, 4)
    ]
    assert np.array_equal(models[0].weights, models[1].weights)
    scored = (
        documents(spark, make_labeled_documents(80)[0] + EDGE_CASE_ROWS)
        .select("doc_id", models[0].score())
        .collect()
    )
    assert len(scored) == 80 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored
    )
    scores = dict(scored)
    assert all((scores[n] > 0.5) == n % 2 for n in range(160, 180))
    assert (
        scores[1]
        == scores[2]
        == scores[3]
        == pytest.approx(1 / (1 + math.exp(-models[0].bias)))
    )


def test_quality_score_is_one_half_without_labels(spark):
    docs = documents(spark, [(1, "text")])
    assert_rows(
        docs.select(
            train_quality_model(docs, make_df(spark, [], LABEL_SCHEMA)).score()
        ),
        [(0.5,)],
    )


def test_predicts_held_out_quality_without_shuffle(spark, data_dir):
    labels = dict(run_sql("SELECT doc_id, quality FROM labels", data_dir))
    result = queries.quality_scores(spark, data_dir)
    assert "Exchange" not in initial_plan(result)
    rows = result.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def collect_predictions(name, flip_labels):
        def is_flipped(doc_id, num_folds, fold):
            return flip_labels and zlib.crc32(str(doc_id).encode()) % num_folds == fold

        docs = [
            (n, text, "zz" if is_flipped(n, 4, 2) else lang)
            for n, text, lang in LANGUAGE_ROWS[:40]
        ]
        corpus_dir = write_corpus(
            spark,
            tmp_path / name,
            docs,
            [(n, n % 2 ^ is_flipped(n, 5, 0)) for n, *_ in docs],
        )
        classifier_queries = queries.quality_scores, queries.language_predictions
        return [
            sorted(query(spark, corpus_dir).collect()) for query in classifier_queries
        ]

    assert collect_predictions("true", False) == collect_predictions("flipped", True)


def test_subword_average_matches_between_training_and_inference():
    subwords = SubwordFeatures(bits=8)
    texts = pa.array(["Été été a", "", "日本語 a a"])
    embeddings = np.random.default_rng(0).normal(size=(256, 3))
    offsets, indices, weights = subwords.shares(texts)
    expected = [
        weights[start:end] @ embeddings[indices[start:end]]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert np.allclose(subwords.average(embeddings, texts), expected)


def test_calibration_fits_temperature_and_threshold():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 5000)
    labels = (rng.random(5000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(
        np.column_stack([0 * logits, 3 * logits]), labels
    ) == pytest.approx(3, rel=0.1)
    confidences = np.array([0.9, 0.8, 0.7, 0.6, 0.55, 0.5])
    assert (
        fit_threshold(confidences, np.array([1, 1, 0, 1, 0, 0], bool), precision=0.75)
        == 0.6
    )


def test_identifies_known_languages_and_rejects_unknown(spark):
    model = train_language_model(
        documents(
            spark,
            [*LANGUAGE_ROWS, (1, None, "aa"), (None, "abc", "lost"), (2, "abc", None)],
        )
    )
    assert model.languages == ("aa", "uu")
    eval_rows = [
        (20, random_language_text("ABCDE", 0)),
        (
            21,
            random_language_text("abcde", 1)
            + f" {random_language_text('üvwxé', 2)}" * 500,
        ),
        (22, "привет мир"),
    ]
    predictions = identify_languages(
        documents(spark, [*eval_rows, (23, "12 + 34!"), *EDGE_CASE_ROWS]), model
    ).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == 4 + len(EDGE_CASE_ROWS) and all(
        0 <= row.confidence <= 1 for row in predictions
    )
    assert [by_id[n].language for n in (20, 21)] == ["aa", "uu"] and by_id[
        20
    ].confidence > 0.8
    assert by_id[22].language in model.languages and not by_id[22].accepted
    assert {by_id[n][1:] for n in (1, 2, 3, 23)} == {("und", 0.0, False)}


def test_model_without_languages_returns_undetermined(spark):
    docs = documents(spark, [(1, "text")])
    assert_rows(
        identify_languages(docs, train_language_model(docs)), [(1, "und", 0.0, False)]
    )


def test_predicts_held_out_languages(spark, data_dir):
    languages = dict(run_sql("SELECT doc_id, lang FROM documents", data_dir))
    held_out = (
        queries.language_predictions(spark, data_dir).filter("held_out").collect()
    )
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) > 0.98
    assert np.mean([row.accepted for row in held_out]) > 0.9
