import random
import zlib

import numpy as np

from swipewatch.llm.jobs import train_toxicity_from_labels
from swipewatch.llm.toxicity import (
    ToxicityFitConfig,
    drop_toxic,
    fit_toxicity,
    minimize_risk,
    score_toxicity,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text, table
from tests.support import collect_by_key

# Insults made up for these tests.
INSULTS = ["blarg", "Snorfle", "grüb", "wazzocky"]


def generate_corpus(size, seed):
    """Generate random texts, appending an insult to every fifth one."""
    rng = random.Random(seed)
    return [
        f"{generate_text(rng, 30, 300)} {rng.choice(INSULTS) * (i % 5 == 0)}!"
        for i in range(size)
    ]


def test_classifies_unseen_texts_with_one_third_of_positives_labelled(spark):
    positives_df = table(spark, "doc_id bigint", zip(range(0, 1500, 15)))
    model = fit_toxicity(
        make_documents(spark, generate_corpus(1500, 1)),
        positives_df,
        0.2,
        ToxicityFitConfig(max_unlabelled=1000),
    )
    long_toxic_text = generate_text(random.Random(3), 200_000, 300) + " BLARG"
    holdout_docs = make_documents(
        spark, [*generate_corpus(300, 2), long_toxic_text, *EDGE_CASE_TEXTS]
    )
    scores = {
        doc_id: row["score"]
        for doc_id, row in collect_by_key(
            score_toxicity(holdout_docs, model), "doc_id"
        ).items()
    }
    assert all(0 <= score <= 1 for score in scores.values())
    toxic_ids = {doc_id for doc_id, score in scores.items() if score >= 0.5}
    assert toxic_ids == set(range(0, 301, 5))
    assert (
        collect_by_key(drop_toxic(holdout_docs, model), "doc_id").keys()
        == scores.keys() - toxic_ids
    )


def test_training_ignores_held_out_and_null_labels(spark):
    docs = make_documents(spark, generate_corpus(500, 1))
    labels = {
        doc_id: int(doc_id % 5 == 0) if doc_id % 7 else None for doc_id in range(500)
    }
    flipped_labels = {
        doc_id: 1 if zlib.crc32(b"%d" % doc_id) % 5 == 0 else label
        for doc_id, label in labels.items()
    }
    label_dfs = [
        table(spark, "doc_id bigint, toxic int", label_map.items())
        for label_map in (labels, flipped_labels)
    ]
    model, flipped_model = (
        train_toxicity_from_labels(docs, label_df) for label_df in label_dfs
    )
    assert len(model.features) and model.features.equals(flipped_model.features)
    assert (model.weights.tolist(), model.bias) == (
        flipped_model.weights.tolist(),
        flipped_model.bias,
    )


def test_non_negative_correction_bounds_estimated_risk_on_clean_text():
    # Each labelled positive has a unique feature, so an uncorrected fit could drive the negative-class risk to -0.3.
    positive_weights = np.append(np.full(20, 0.05), 0)
    unlabelled_weights = np.append(np.zeros(20), 1)
    parameters = minimize_risk(
        np.arange(20),
        np.arange(20),
        positive_weights,
        unlabelled_weights,
        0.3,
        ToxicityFitConfig(),
    )
    scores = 1 / (1 + np.exp(-np.append(parameters[:-1], 0) - parameters[-1]))
    assert (unlabelled_weights - 0.3 * positive_weights) @ scores > -0.05


def test_scores_are_zero_without_labelled_positives(spark):
    docs = make_documents(spark, generate_corpus(10, 1))
    model = fit_toxicity(docs, table(spark, "doc_id bigint", [(99,)]), 0.2)
    assert {row.score for row in score_toxicity(docs, model).collect()} == {0.0}
