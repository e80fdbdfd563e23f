import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from swipewatch.llm import masked_lm
from swipewatch.llm.adam import Adam, SparseRowGradient
from swipewatch.llm.masked_lm import (
    Training,
    train_and_score_documents,
    compute_pseudo_likelihoods,
    train_masked_model,
)
from swipewatch.llm.window_network import (
    Prediction,
    NetworkShape,
    fit_network_shape,
    initialize_parameters,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents
from tests.support import collect_by_key

SMALL_SHAPE = NetworkShape(radius=1, grid=3, embedding=2, hidden=4)


def generate_counting_text(rng, length):
    """Return a cyclic word sequence in which each word is fully determined by its neighbours."""
    start = rng.randrange(20)
    return [f"n{(start + offset) % 20}" for offset in range(length)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = make_documents(
        spark,
        [" ".join(generate_counting_text(rng, 40)) for _ in range(600)]
        + EDGE_CASE_TEXTS,
    )
    return train_masked_model(
        docs,
        Training(
            NetworkShape(grid=8), mask_rate=0.5, batch_size=16, learning_rate=0.01
        ),
    )


def score_texts(spark, model, texts):
    return collect_by_key(
        compute_pseudo_likelihoods(make_documents(spark, texts), model), "doc_id"
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    rng = random.Random(2)
    words = generate_counting_text(rng, 60)
    scores = score_texts(spark, model, map(" ".join, [words, rng.sample(words, 60)]))
    assert scores[0]["pseudo_perplexity"] < 1.2 and scores[1]["pseudo_perplexity"] > 20


def test_score_covers_all_words_and_is_independent_of_other_documents(spark, model):
    cycle = " ".join(f"n{i}" for i in range(20)) + " "
    scores = score_texts(
        spark, model, [cycle, cycle * 2, cycle * 10_000, "n7 n3", cycle]
    )
    one_cycle, two_cycles, many_cycles = (
        scores[doc_id]["log_likelihood"] for doc_id in range(3)
    )
    assert scores[2]["n_words"] == 200_000 and many_cycles == pytest.approx(
        one_cycle + 9_999 * (two_cycles - one_cycle), rel=0.01
    )
    assert scores[4]["log_likelihood"] == pytest.approx(one_cycle, abs=1e-4)


def test_edge_case_texts_and_unseen_words_get_finite_scores(spark, model):
    scores = score_texts(spark, model, [*EDGE_CASE_TEXTS, "never seen before"])
    assert [
        scores[0][name] for name in ("n_words", "log_likelihood", "pseudo_perplexity")
    ] == [0, 0.0, None]
    assert all(
        -math.inf < row["log_likelihood"] < 0
        for row in scores.values()
        if row["n_words"]
    )


def test_prediction_is_normalized_and_depends_on_left_and_right_context():
    parameters = initialize_parameters(SMALL_SHAPE, np.arange(9), seed=1) * 5

    def predict_probabilities(left, right):
        return np.exp(
            Prediction(
                SMALL_SHAPE, parameters, np.tile([left, right], (9, 1)), np.arange(9)
            ).log_probabilities()
        )

    assert predict_probabilities(2, 3).sum() == pytest.approx(1, abs=1e-5)
    assert not np.allclose(predict_probabilities(2, 3), predict_probabilities(4, 3))
    assert not np.allclose(predict_probabilities(2, 3), predict_probabilities(2, 4))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    parameters = rng.normal(
        size=len(initialize_parameters(SMALL_SHAPE, np.ones(9), seed=1))
    )
    examples = rng.integers(9, size=(12, 2)), rng.integers(9, size=12)

    def loss(delta):
        return (
            -Prediction(SMALL_SHAPE, parameters + delta, *examples)
            .log_probabilities()
            .mean()
        )

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in np.eye(len(parameters)) * 1e-6
    ]
    assert Prediction(SMALL_SHAPE, parameters, *examples).gradient() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_predicts_from_context_when_vocabulary_exceeds_cell_count(spark):
    rng = random.Random(3)
    docs = make_documents(
        spark, [" ".join(generate_counting_text(rng, 40)) for _ in range(600)]
    )
    model = train_masked_model(
        docs, Training(NetworkShape(grid=3), batch_size=16, learning_rate=0.01)
    )
    words = generate_counting_text(rng, 60)
    scores = score_texts(spark, model, map(" ".join, [words, rng.sample(words, 60)]))
    assert scores[0]["pseudo_perplexity"] < 1.2 and scores[1]["pseudo_perplexity"] > 20


def test_tokens_in_shared_cells_keep_frequencies_and_are_distinguishable():
    counts = np.arange(11, 0, -1) * 10_000
    lengths = np.array([1] * 8 + [2, 7, 31])
    shape, cells = fit_network_shape(SMALL_SHAPE, counts, lengths)
    parameters = initialize_parameters(shape, cells, seed=1).astype(float)
    tokens = np.arange(lengths.sum())
    layers = dict(shape.views(parameters))
    layers["hidden_bias"][:] = 1

    def predict_probabilities(left):
        return np.exp(
            Prediction(
                shape, parameters, np.tile([left, 0], (len(tokens), 1)), tokens
            ).log_probabilities()
        )

    probs_by_context = np.array([predict_probabilities(token) for token in tokens])
    assert probs_by_context.sum(axis=1) == pytest.approx(1)
    assert len(np.unique(probs_by_context.round(12), axis=0)) == len(tokens)
    assert len(np.unique((probs_by_context[1] / probs_by_context[2]).round(12))) == len(
        tokens
    )
    layers["output"][:] = 0
    assert predict_probabilities(1) == pytest.approx(
        np.repeat(counts, lengths) / (counts @ lengths), rel=1e-4
    )


def test_gradient_within_shared_cells_matches_finite_differences():
    rng = np.random.default_rng(2)
    shape, cells = fit_network_shape(
        SMALL_SHAPE, np.array([3, 2, 1]), np.array([8, 4, 28])
    )
    parameters = rng.normal(size=len(initialize_parameters(shape, cells, seed=1)))
    examples = rng.integers(40, size=(40, 2)), np.arange(40)

    def loss(delta):
        return (
            -Prediction(shape, parameters + delta, *examples).log_probabilities().mean()
        )

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in np.eye(len(parameters)) * 1e-6
    ]
    assert Prediction(shape, parameters, *examples).gradient() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_joined_vocabulary_keeps_frequencies_and_matches_broadcast_scores(spark):
    docs = make_documents(
        spark,
        ["common " * 900, "middling " * 60, "seldom common middling", *EDGE_CASE_TEXTS],
    )
    texts = [
        "middling",
        "seldom",
        *EDGE_CASE_TEXTS,
        "common seldom unheard one middling common seldom",
        "common",
    ]
    join_model, broadcast_model = (
        train_masked_model(docs, Training(epochs=0, rare_share=share))
        for share in (0.1, 0)
    )
    scores = score_texts(spark, join_model, texts)
    expected = score_texts(spark, broadcast_model, texts)
    assert scores[0]["log_likelihood"] - scores[1]["log_likelihood"] == pytest.approx(
        math.log(60), abs=1
    )
    for doc_id, row in expected.items():
        assert scores[doc_id]["log_likelihood"] == pytest.approx(
            row["log_likelihood"], abs=1e-4
        )
    assert len(join_model.lexicon.value) == 1


def test_train_and_score_matches_separate_training_and_scoring(spark):
    texts = ["a a a a b c", "c a d", *EDGE_CASE_TEXTS]
    config = Training(rare_share=0.2)
    docs = make_documents(spark, texts)
    actual = dict(
        train_and_score_documents(docs, config)
        .select("doc_id", "log_likelihood")
        .collect()
    )
    expected = score_texts(spark, train_masked_model(docs, config), texts)
    assert actual == pytest.approx(
        {doc_id: row["log_likelihood"] for doc_id, row in expected.items()}, abs=1e-4
    )


def test_every_position_is_a_training_target(spark):
    docs = make_documents(spark, [f"left{i} right{i}" for i in range(100)])
    models = train_masked_model(docs, Training(epochs=0)), train_masked_model(docs)
    before, after = (
        dict(model.shape.views(model.parameters))["embedding"] for model in models
    )
    # A word's embedding is updated only if its sole neighbour is a target. The boundary token's is updated too.
    assert (np.abs(after - before).max(axis=1) > 1e-5).sum() == 201


def test_adam_step_matches_reference_without_copying_parameters():
    gradients = np.random.default_rng(1).normal(size=(3, 200_001)) * np.logspace(
        -12, 0, 200_001
    )
    parameters, expected, first_moment, second_moment = np.zeros(
        (4, gradients.shape[1])
    )
    optimizer = Adam(parameters, 0.01)
    for step, gradient in enumerate(gradients, 1):
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        expected -= (
            0.01
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        tracemalloc.start()
        optimizer.step(gradient)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak_bytes < parameters.nbytes / 2
    assert np.allclose(parameters, expected, rtol=0, atol=1e-12)


def test_adam_converges_without_underflow_on_zero_gradients():
    parameters = np.ones(4, np.float32)
    optimizer = Adam(parameters, 0.005)
    optimizer.step(np.full(4, 0.01, np.float32))
    with np.errstate(under="raise"):
        for _ in range(1_500):
            optimizer.step(np.zeros(4, np.float32))
    steps = np.arange(1, 1_502)
    learning_rates = 0.005 * np.sqrt(1 - 0.999**steps) / (1 - 0.9**steps)
    updates = (
        learning_rates
        * 1e-3
        * 0.9 ** (steps - 1)
        / (np.sqrt(1e-7 * 0.999 ** (steps - 1)) + 1e-8)
    )
    assert parameters == pytest.approx(1 - updates.sum(), abs=2e-6)


def test_tokens_map_to_cells_via_lookup_table_and_search():
    shape, _ = fit_network_shape(
        NetworkShape(), np.array([3, 2, 1]), np.array([5_000, 280_000, 40])
    )
    assert np.array_equal(
        shape.cells_of(np.arange(285_040)),
        np.repeat(np.arange(shape.cells), shape.sizes),
    )


def test_replicas_are_packed_into_few_rows_and_weighted_by_word_count(model):
    def train_replica(text):
        rare_tokens = pa.nulls(
            1, pa.list_(pa.struct({"position": pa.int32(), "token": pa.int64()}))
        )
        batch = pa.record_batch({"doc_id": [1], "text": [text], "rare": rare_tokens})
        return next(
            masked_lm._train_replica(
                [batch], masked_lm._NetworkState.of(model), Training(), epoch=0
            )
        )

    replicas = train_replica("n1 n5 n9"), train_replica("n4")
    assert len(replicas[0]) < len(model.parameters) / 1_000
    first, second, mean = (
        batch["values"].flatten().to_numpy()
        for batch in (*replicas, *masked_lm._average_parameters(replicas))
    )
    assert mean == pytest.approx((3 * first + second) / 4, abs=1e-6)


def test_sparse_and_dense_gradients_give_identical_updates():
    rng = np.random.default_rng(1)
    sparse_params, dense_params = np.tile(
        rng.normal(size=6_000 * 16 + 50).astype(np.float32), (2, 1)
    )
    optimizers = Adam(sparse_params, 0.005), Adam(dense_params, 0.005)
    for _ in range(70):
        rows = np.unique(rng.integers(6_000, size=rng.integers(1, 4_000)))
        gradient = np.zeros_like(dense_params)
        embedding_gradient = gradient[:-50].reshape(-1, 16)
        embedding_gradient[rows], gradient[-50:] = rng.normal(
            size=(len(rows), 16)
        ), rng.normal(size=50)
        optimizers[0].step(
            SparseRowGradient(rows, embedding_gradient[rows], gradient[-50:])
        )
        optimizers[1].step(gradient)
    assert np.array_equal(sparse_params, dense_params)


def test_multi_batch_training_and_scoring_match_separate_batches():
    rng = np.random.default_rng(3)
    shape, cells = fit_network_shape(
        SMALL_SHAPE, np.array([3, 2, 1]), np.array([8, 4, 28])
    )
    contexts = rng.integers(40, size=(90, 2))
    offsets = np.array([0, 40, 45, 46, 90])
    # The second batch uses fewer levels than the first, so stale gradients must not carry over.
    targets = np.r_[0:40, 0:5, rng.integers(40, size=45)]
    actual_params, expected_params = (
        initialize_parameters(shape, cells, seed=1) for _ in range(2)
    )
    prediction = Prediction(shape, actual_params, contexts, targets, offsets)
    batches = [
        Prediction(shape, expected_params, contexts[rows], targets[rows])
        for rows in map(slice, offsets, offsets[1:])
    ]
    optimizers = Adam(actual_params, 0.01), Adam(expected_params, 0.01)
    for gradient, batch in zip(prediction.gradients(), batches, strict=True):
        optimizers[0].step(gradient)
        optimizers[1].step(batch.gradient())
    assert actual_params == pytest.approx(expected_params, abs=1e-6)
    expected = np.concatenate([batch.log_probabilities() for batch in batches])
    assert prediction.log_probabilities() == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("bias", [-500, 500])
def test_extreme_logits_are_clipped(bias):
    parameters = np.zeros_like(initialize_parameters(SMALL_SHAPE, np.ones(9), seed=1))
    dict(SMALL_SHAPE.views(parameters))["row_bias"][0] = bias
    logits = np.array([math.copysign(40, bias), 0, 0])
    scores = Prediction(
        SMALL_SHAPE, parameters, np.zeros((3, 2), int), np.arange(3)
    ).log_probabilities()
    assert scores == pytest.approx(logits - np.log(3 * np.exp(logits).sum()), abs=1e-4)


def test_training_step_skips_gradients_for_unused_embeddings(model, monkeypatch):
    gradients = []
    monkeypatch.setattr(Adam, "step", lambda _, gradient: gradients.append(gradient))
    rare_tokens = pa.nulls(
        1, pa.list_(pa.struct({"position": pa.int32(), "token": pa.int64()}))
    )
    batch = pa.record_batch(
        {"doc_id": [1], "text": ["n1 n5 n9 n1"], "rare": rare_tokens}
    )
    next(
        masked_lm._train_replica(
            [batch], masked_lm._NetworkState.of(model), Training(), epoch=0
        )
    )
    # Three distinct words plus the boundary token.
    assert [gradient.of_rows.shape for gradient in gradients] == [
        (4, model.shape.embedding)
    ]
