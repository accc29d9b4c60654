"""Tests for the factorization machine toxicity classifier. All insults and target groups are fictional."""

import numpy as np
import pytest

from tests.helpers import collect_tuples
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, random_text
from topicloom.llm.factorization import FactorizationMachine
from topicloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

# Each insult is toxic for only one of the groups, an interaction that a linear model over terms cannot represent.
PHRASES = {
    "zonk vorples": 1,
    "quux mimsies": 1,
    "zonk mimsies": 0,
    "quux vorples": 0,
    "snarkish": 1,
    **{f"filler{i}": 0 for i in range(10)},
}


def make_examples(seeds: range) -> list[tuple]:
    phrases = {seed: list(PHRASES)[seed % len(PHRASES)] for seed in seeds}
    return [
        (seed, f" {phrase}".replace(" ", f" {random_text(seed, 30)} "), PHRASES[phrase])
        for seed, phrase in phrases.items()
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = make_examples(range(1_500))
    label_rows = [(doc_id, toxic) for doc_id, _, toxic in rows] + [
        (0, 1),
        (None, 1),
        (-1, 0),
        (-7, 0),
        (-9, None),
        (-99, 1),
    ]
    return fit_toxicity(
        documents(spark, [row[:2] for row in rows] + EDGE_CASE_DOCUMENTS),
        labels(spark, label_rows),
    )


def test_term_interactions_generalize_to_held_out_texts(spark, model):
    rows = make_examples(range(2_000, 2_300))
    predictions = (
        score_toxicity(documents(spark, [row[:2] for row in rows]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        np.mean(
            [row.predicted == toxic for row, (_, _, toxic) in zip(predictions, rows)]
        )
        >= 0.99
    )


def test_detects_insult_variant_at_end_of_long_text(spark, model):
    docs_df = documents(
        spark, [(1, f"{random_text(1, 100_000)} SNARKISHLY!"), *EDGE_CASE_DOCUMENTS]
    )
    assert collect_tuples(drop_toxic(docs_df, model)) == collect_tuples(docs_df)[1:]
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=3), rng.normal(size=(3, 2))
    )
    rows = np.array([0, 0, 0, 1, 1])
    features = np.array([0, 1, 2, 0, 2])
    y_true = np.array([1, 0, 1])

    def log_loss() -> float:
        return -np.log(np.abs(1 - y_true - fm.probabilities(rows, features, 3))).mean()

    for param, grad in zip(fm, fm.gradient(rows, features, y_true)):
        for index in np.ndindex(param.shape):
            base_loss = log_loss()
            param[index] += 1e-7
            assert (log_loss() - base_loss) / 1e-7 == pytest.approx(
                grad[index], abs=1e-4
            )


def test_empty_tables(spark, model):
    assert collect_tuples(score_toxicity(documents(spark, []), model)) == []
    docs_df = documents(spark, [(1, "some words")])
    assert collect_tuples(
        score_toxicity(docs_df, fit_toxicity(docs_df, labels(spark, [])))
    ) == [(1, pytest.approx(0.1), 0)]
