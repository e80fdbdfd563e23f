"""A toxicity classifier trained on confirmed toxic documents and unlabelled text, without negative examples.

Training minimizes the non-negative positive-unlabelled (nnPU) risk (Kiryo, Niu, du Plessis and Sugiyama, 2017). The
negative-class risk is estimated as the loss on unlabelled text minus the toxic contribution, weighted by the class
prior. An estimate below zero indicates overfitting, so that step performs gradient ascent on the estimate instead.

The model is linear over binary word and stem features, so a toxic word has the same weight regardless of text length.
Text is the only input. A null or empty text has no features and is scored on the bias alone. If there are no confirmed
examples or no discriminative features, every score is 0. The subpackage's conventions also apply.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, log

from swipewatch.functions.draws import uniform
from swipewatch.llm.adam import Adam
from swipewatch.llm.arrays import (
    split_batches,
    mark_run_starts,
    mix_hash64,
    count_codes,
    tokenize_words,
)
from swipewatch.llm.corpus import (
    deduplicate_by_key,
    limit_arrow_batch_size,
    select_texts,
)
from swipewatch.llm.findings import SparseLookup
from swipewatch.operators.bounded import prepare_join_side
from swipewatch.session import materialize, spread

THRESHOLD = 0.5
STEM_BYTES = 4

_FEATURE_BITS = 42


@dataclass(frozen=True)
class ToxicityFitConfig:
    """Training limits and hyperparameters. Scoring always covers the full text of every document.

    The model is fitted on hash-based samples of at most ``max_confirmed`` toxic and ``max_unlabelled`` unlabelled
    documents. Up to ``max_features`` features are selected. A feature qualifies if an estimated majority of the
    documents containing it are toxic and its log-likelihood ratio against chance is at least ``min_evidence``.
    """

    max_confirmed: int = 20_000
    max_unlabelled: int = 50_000
    max_features: int = 10_000
    min_evidence: float = 4.0
    steps: int = 400
    learning_rate: float = 0.1
    penalty: float = 1e-5
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    features: pd.Index
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: ToxicityFitConfig = ToxicityFitConfig(),
) -> ToxicityModel:
    """Fit a model on ``docs``. ``prior`` is the toxic fraction; ``confirmed`` lists known toxic documents by ``doc_id``."""
    if not 0 <= prior <= 1:
        raise ValueError("The class prior is a share between 0 and 1.")
    texts = select_texts(deduplicate_by_key(docs))
    ids = texts.select("doc_id")
    toxic = _sample_texts(
        texts,
        ids.join(confirmed.select("doc_id"), "doc_id", "left_semi"),
        config.max_confirmed,
        config,
    )
    unlabelled = _sample_texts(texts, ids, config.max_unlabelled, config)
    features = (
        _select_features(toxic, unlabelled, prior, config)
        if prior and not toxic.isEmpty()
        else []
    )
    if not len(features):
        return ToxicityModel(pd.Index([], np.int64), np.empty(0), -math.inf)

    feature_set_counts = [
        _count_feature_sets(sample, features) for sample in (toxic, unlabelled)
    ]
    feature_sets = pa.concat_tables(feature_set_counts)["features"].combine_chunks()
    sample_weights = np.zeros((2, len(feature_sets)))
    for weights, offset, table in zip(
        sample_weights, (0, len(feature_set_counts[0])), feature_set_counts
    ):
        weights[offset : offset + len(table)] = (
            table["count"].to_numpy() / pc.sum(table["count"]).as_py()
        )
    row_idx = pc.list_parent_indices(feature_sets).to_numpy()
    feature_idx = feature_sets.flatten().to_numpy()
    parameters = minimize_risk(row_idx, feature_idx, *sample_weights, prior, config)
    return ToxicityModel(features, parameters[:-1], float(parameters[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return a toxicity ``score`` between 0 and 1 for each document."""
    return _score_documents(deduplicate_by_key(docs), model)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the documents that score below the threshold, preserving all columns."""
    docs = deduplicate_by_key(docs)
    toxic_ids = (
        _score_documents(docs, model).where(col("score") >= threshold).select("doc_id")
    )
    with limit_arrow_batch_size(docs.sparkSession):
        return SparseLookup(toxic_ids).join(docs, "left_anti")


def minimize_risk(
    row_idx: np.ndarray,
    feature_idx: np.ndarray,
    toxic_weights: np.ndarray,
    unlabelled_weights: np.ndarray,
    prior: float,
    config: ToxicityFitConfig,
) -> np.ndarray:
    """Minimize the nnPU risk under the sigmoid loss and return the feature weights followed by the bias.

    ``row_idx`` and ``feature_idx`` are the coordinates of a sparse binary feature matrix. ``toxic_weights`` and
    ``unlabelled_weights`` are each example's relative frequency in the two samples. Feature weights are constrained to
    be non-negative, so padding a text cannot lower its score.
    """
    parameters = np.zeros(feature_idx.max(initial=-1) + 2)
    weights = parameters[:-1]
    optimizer = Adam(parameters, config.learning_rate)
    positive_weights = prior * toxic_weights
    negative_weights = unlabelled_weights - positive_weights
    for _ in range(config.steps):
        scores = _sigmoid(
            np.bincount(row_idx, weights[feature_idx], len(toxic_weights))
            + parameters[-1]
        )
        negative_risk = negative_weights @ scores
        logit_grads = (
            (
                negative_weights - positive_weights
                if negative_risk >= 0
                else -negative_weights
            )
            * scores
            * (1 - scores)
        )
        optimizer.step(
            np.append(
                np.bincount(feature_idx, logit_grads[row_idx], len(weights))
                + config.penalty,
                logit_grads.sum(),
            )
        )
        np.maximum(weights, 0, out=weights)
    return parameters


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _sample_texts(
    texts: DataFrame, ids: DataFrame, sample_size: int, config: ToxicityFitConfig
) -> DataFrame:
    """Sample the texts with the lowest hash-based random keys. Ids are prefiltered to keep the sort small."""
    sample_key = uniform(col("doc_id"), config.seed)
    sampled_ids = (
        ids.where(sample_key * ids.count() < 2 * sample_size + 100)
        .orderBy(sample_key, "doc_id")
        .limit(sample_size)
    )
    return materialize(
        spread(texts)
        .join(prepare_join_side(sampled_ids), "doc_id", "left_semi")
        .select("text")
    )


def _select_features(
    toxic: DataFrame, unlabelled: DataFrame, prior: float, config: ToxicityFitConfig
) -> pd.Index:
    def compute_doc_frequencies(sample: DataFrame, count_col: str) -> DataFrame:
        counts = sample.mapInArrow(
            lambda batches: count_codes(
                _deduplicate_per_row(*_extract_features(batch["text"]))[1]
                for batch in split_batches(batches)
            ),
            "code bigint, n bigint",
        )
        return counts.groupBy("code").agg(F.sum("n").alias(count_col))

    observed = col("toxic")
    expected = greatest(
        col("unlabelled") * (toxic.count() / unlabelled.count()), prior * observed
    )
    selected = (
        compute_doc_frequencies(toxic, "toxic")
        .join(compute_doc_frequencies(unlabelled, "unlabelled"), "code", "left")
        .withColumn(
            "evidence", observed * log(observed / expected) - observed + expected
        )
        .where(
            (prior * observed > 0.5 * expected)
            & (col("evidence") >= config.min_evidence)
        )
        .orderBy(desc("evidence"), "code")
        .limit(config.max_features)
    )
    return pd.Index(selected.select("code").toArrow()["code"].to_numpy())


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word, and of the stem of every word longer than ``STEM_BYTES``."""
    words = tokenize_words(texts)
    long_word_idx = np.flatnonzero(words.head >> np.uint64(8 * STEM_BYTES))
    stem_hashes = mix_hash64(
        mix_hash64(words.head[long_word_idx] << np.uint64(64 - 8 * STEM_BYTES))
    )
    hashes = np.concatenate(
        [mix_hash64(words.code.view(np.uint64)), stem_hashes]
    ) >> np.uint64(64 - _FEATURE_BITS)
    return np.concatenate([words.row, words.row[long_word_idx]]), hashes.view(np.int64)


def _deduplicate_per_row(
    row_idx: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(row_idx << _FEATURE_BITS | values)
    pairs = pairs[mark_run_starts(pairs)]
    return pairs >> _FEATURE_BITS, pairs & (1 << _FEATURE_BITS) - 1


def _match_model_features(
    texts: pa.Array, features: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row index, feature index) pairs for the model features present in each text."""
    row_idx, hashes = _extract_features(texts)
    feature_idx = features.get_indexer(hashes)
    return _deduplicate_per_row(
        row_idx[feature_idx >= 0], feature_idx[feature_idx >= 0]
    )


def _count_feature_sets(sample: DataFrame, features: pd.Index) -> pa.Table:
    """Return each distinct set of ``features`` in a sample with its document ``count``."""

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_idx, feature_idx = _match_model_features(batch["text"], features)
            offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "features": pa.ListArray.from_arrays(
                        offsets, feature_idx.astype(np.int32)
                    )
                }
            )

    return (
        sample.mapInArrow(featurize_batches, "features array<int>")
        .groupBy("features")
        .count()
        .orderBy("features")
        .toArrow()
    )


def _score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    return spread(select_texts(docs)).mapInArrow(
        partial(_score_batches, model=model), "doc_id bigint, score double"
    )


def _score_batches(
    batches: Iterable[pa.RecordBatch], model: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        row_idx, feature_idx = _match_model_features(batch["text"], model.features)
        logits = (
            np.bincount(row_idx, model.weights[feature_idx], len(batch)) + model.bias
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": _sigmoid(logits)})
