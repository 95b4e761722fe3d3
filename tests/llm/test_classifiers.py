import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ledgerwind.llm import queries
from ledgerwind.llm.features import SparseMatrix, sigmoid
from ledgerwind.llm.quality import (
    QualitySettings,
    fit_ftrl,
    score_quality,
    train_quality_model,
)
from ledgerwind.llm.samples import TrainingExamples, held_out
from ledgerwind.llm.tables import read_corpus_table
from ledgerwind.llm.toxicity import (
    ToxicitySettings,
    fit_ordinal_regression,
    compute_loss_gradients,
    score_toxicity,
    train_toxicity_model,
)
from ledgerwind.values import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_records,
    make_texts_df,
    with_conflicting_columns,
)

# Synthetic insults keyed by toxicity grade, from mild to severe.
INSULTS = {
    0: [""],
    1: ["grumble", "dawdler"],
    2: ["blockhead", "churl"],
    3: ["wretch", "vermin"],
}


def generate_labelled_rows(num_rows, seed):
    rng = random.Random(seed)
    grades = [i % 4 for i in range(num_rows)]
    return [
        (f"{generate_text(rng.random(), 30, 60)} {rng.choice(INSULTS[grade])}", grade)
        for grade in grades
    ]


def make_examples(rows):
    return TrainingExamples(
        [text.encode() for text, _ in rows], np.array([label for _, label in rows])
    )


def make_labelled_df(spark, rows):
    return create_dataframe(spark, rows, "text string, label int").coalesce(2)


def test_single_ftrl_step_matches_manual_calculation():
    settings = QualitySettings(alpha=2.0, beta=0.5, l1=0.1, l2=0.3, epochs=1)
    model = fit_ftrl(make_examples([("word", 1)]), settings)
    # The gradient is -0.5, so the weight is (0.5 - l1) / ((beta + 0.5) / alpha + l2).
    assert model.weights.tolist() == pytest.approx(
        [0.5]
    ) and model.bias == pytest.approx(0.5)
    assert (
        len(
            fit_ftrl(
                make_examples([("word", 1)]), QualitySettings(l1=0.5, epochs=1)
            ).weights
        )
        == 0
    )


def test_quality_model_learns_word_order_and_detects_repeated_unseen_words():
    def repeat_words(text):
        return " ".join(word for word in text.split() for _ in range(3))

    rows = []
    for seed in range(60):
        rows += [
            (generate_text(seed, 40), 1),
            (repeat_words(generate_text(-seed, 14)), 0),
            ("buy now", 0),
            ("now buy", 1),
        ]
    model = fit_ftrl(make_examples(rows), QualitySettings())
    scores = model.score(
        [
            b"buy now",
            b"now buy",
            repeat_words("Quite fresh words").encode(),
            generate_text(99, 40).encode(),
        ]
    )
    assert (scores > 0.5).tolist() == [False, True, False, True]
    assert len(model.weights) < 100


def test_quality_model_handles_edge_cases(spark):
    rows = [
        ("good text", 1),
        ("good text", 1),
        ("$$$ bad $$$", 0),
        (None, 0),
        ("unlabelled", None),
    ]
    model = train_quality_model(make_labelled_df(spark, rows))
    documents_df = with_conflicting_columns(
        make_texts_df(spark, [*EDGE_CASE_TEXTS, "good text " * 200_000]), "score"
    )
    scores = [
        row["score"] for row in collect_records(score_quality(documents_df, model))
    ]
    assert scores[:3] == pytest.approx([sigmoid(model.bias)] * 3)
    assert (
        scores[-3] == scores[-2]
        and scores[-1] > 0.5
        and all(0 <= score <= 1 for score in scores)
    )
    assert score_quality(documents_df.limit(0), model).count() == 0
    assert train_quality_model(make_labelled_df(spark, [])).score(
        [b"anything"]
    ).tolist() == [0.5]


def test_ordinal_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = SparseMatrix(
        8, np.repeat(np.arange(8), 3), np.tile(np.arange(3), 8), rng.random(24)
    )
    grades = np.arange(8) % 4
    base_params = np.array([0.5, 1.0, 2.0, 0.2, 1.5, 3.0])

    def loss(params):
        thresholds = np.array([-np.inf, *params[3:], np.inf])
        scores = features.dot(params[:3])
        return -np.log(
            sigmoid(thresholds[grades + 1] - scores)
            - sigmoid(thresholds[grades] - scores)
        ).sum()

    numerical_gradients = [
        (loss(base_params + step) - loss(base_params - step)) / 2e-6
        for step in np.eye(6) * 1e-6
    ]
    assert np.concatenate(
        compute_loss_gradients(features, grades, base_params[:3], base_params[3:])
    ) == pytest.approx(numerical_gradients, abs=1e-6)


def test_ordinal_regression_learns_four_ordered_grades():
    model = fit_ordinal_regression(
        make_examples(generate_labelled_rows(400, 1)), ToxicitySettings()
    )
    test_examples = make_examples(generate_labelled_rows(200, 2))
    exceedance_probs = model.exceedance(test_examples.texts)
    assert (
        len(model.thresholds) == 3
        and (np.diff(model.thresholds) > 0).all()
        and (np.diff(exceedance_probs) <= 0).all()
    )
    assert np.abs(exceedance_probs.sum(axis=1) - test_examples.labels).mean() < 0.15


def test_toxicity_model_handles_edge_cases(spark):
    model = train_toxicity_model(
        make_labelled_df(
            spark, [*generate_labelled_rows(200, 1), (None, 0), ("unlabelled", None)]
        )
    )
    long_text = generate_text(3, 200_000, 60) + " VERMIN" * 9000
    documents_df = with_conflicting_columns(
        make_texts_df(spark, [*EDGE_CASE_TEXTS, long_text]), "toxic", "severity"
    )
    scored = collect_records(score_toxicity(documents_df, model))
    assert [(row["toxic"], row["grade"]) for row in scored] == [(False, 0)] * len(
        EDGE_CASE_TEXTS
    ) + [(True, 3)]
    assert (
        scored[0]["severity"]
        == scored[1]["severity"]
        == min(row["severity"] for row in scored)
    )
    assert score_toxicity(documents_df.limit(0), model).count() == 0
    assert train_toxicity_model(make_labelled_df(spark, [])).exceedance(
        [b"vermin", b""]
    ).tolist() == [[0.0], [0.0]]


def test_training_on_only_toxic_examples_gives_finite_scores():
    model = fit_ordinal_regression(
        make_examples([("vermin", 1), ("", 1)]), ToxicitySettings(), split_flags_into=3
    )
    assert np.isfinite(model.exceedance([b"vermin", b""])).all()


def test_held_out_accuracy_on_sample_corpus(spark, sample_tables):
    labels_df = read_corpus_table(spark, sample_tables, "labels").withColumnRenamed(
        "toxic", "flagged"
    )
    quality = collect_records(
        queries.quality_scores(spark, sample_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert np.mean([row["predicted"] == row["quality"] for row in quality]) > 0.95

    toxicity = collect_records(
        queries.toxicity_grades(spark, sample_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert np.mean([row["toxic"] for row in toxicity if row["flagged"]]) >= 0.5
    assert np.mean([row["toxic"] for row in toxicity if not row["flagged"]]) < 0.02


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    documents_df = make_texts_df(
        spark, [generate_text(seed, 20) + " !!!" * (seed % 2) for seed in range(40)]
    )
    scores = []
    for name, held_out_label in (("zeros", 0), ("ones", 1)):
        label = (
            when(held_out("doc_id"), held_out_label)
            .otherwise(col("doc_id") % 2)
            .cast("int")
        )
        documents_df.write.parquet(str(tmp_path / name / "documents.parquet"))
        documents_df.select("doc_id", label.alias("quality")).write.parquet(
            str(tmp_path / name / "labels.parquet")
        )
        scores.append(
            collect_records(queries.quality_scores(spark, str(tmp_path / name)))
        )
    assert scores[0] == scores[1] and any(row["held_out"] for row in scores[0])
