"""Score documents by masked pseudo-likelihood: the sum of each word's log-probability given its context.

The model is trained on the whole corpus. Words are counted across all documents, and the network is sized so that each
word has its own token ID, assigned by frequency rank. Tasks look up frequent words in a broadcast lexicon, while rare
words stay in a table that is joined to the documents. Each task then trains a replica of the network on masked words
from its partition, and Spark averages the replicas' parameters. Each epoch shards the documents across a few such
averaging rounds. Only the lexicon, the histogram of word counts and the parameters are collected to the driver.

Masking is hash-based, so task retries are deterministic, but a different partitioning gives a slightly different model.
Null or empty text has no words, a log-likelihood of 0 and null perplexity. The subpackage's conventions otherwise apply.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exp,
    lit,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from swipewatch.llm.adam import Adam
from swipewatch.llm.arrays import (
    aligned_zeros,
    iter_chunk_slices,
    split_batches,
    ragged_indices,
    mix_hash64,
    count_codes,
    tokenize_words,
)
from swipewatch.llm.corpus import (
    deduplicate_by_key,
    limit_arrow_batch_size,
    select_texts,
)
from swipewatch.llm.window_network import (
    Prediction,
    NetworkShape,
    fit_network_shape,
    initialize_parameters,
)
from swipewatch.operators.ordering import with_row_number
from swipewatch.session import (
    materialize,
    spread,
    materialize_to_parquet,
    temporary_work_dir,
)

# Reserved token IDs for padding at text boundaries and for out-of-vocabulary words. Corpus words follow in rank order.
EDGE, UNSEEN, FIRST_WORD = 0, 1, 2

_COUNT_BATCH_SIZE = 1 << 22
_SCORE_BATCH_SIZE = 2048
_PREPARE_BATCH_SIZE = 1 << 14
_PARAMETERS_PER_ROW = 2048


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. ``mask_rate`` is the fraction of each document's words masked and predicted per epoch.

    Words with a corpus frequency of at most ``rare_share`` get their token IDs through a join, which limits the lexicon
    to ``1 / rare_share`` entries. They are modeled like any other word.
    """

    shape: NetworkShape = NetworkShape()
    epochs: int = 1
    averagings: int = 3
    mask_rate: float = 1.0
    batch_size: int = 512
    learning_rate: float = 0.005
    rare_share: float = 1e-6
    seed: int = 42


@dataclass(frozen=True)
class MaskedModel:
    """A masked LM. ``lexicon`` holds frequent word hashes by rank; ``rare_words`` maps other hashes to token IDs."""

    shape: NetworkShape
    lexicon: Broadcast[pd.Index]
    rare_words: DataFrame
    parameters: np.ndarray


def train_masked_model(docs: DataFrame, training: Training = Training()) -> MaskedModel:
    """Build the vocabulary and train the network on all documents."""
    with _train_model(docs, training) as (model, _):
        return model


def compute_pseudo_likelihoods(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return each document's ``n_words``, ``log_likelihood`` (natural log, summed) and ``pseudo_perplexity``."""
    return _score_texts(
        _with_rare_tokens(spread(select_texts(deduplicate_by_key(docs))), model), model
    )


def train_and_score_documents(
    docs: DataFrame, training: Training = Training()
) -> DataFrame:
    """Train on the documents and score them as in ``compute_pseudo_likelihoods``, joining rare words only once."""
    with _train_model(docs, training) as (model, texts):
        return materialize(_score_texts(texts, model))


@contextmanager
def _train_model(
    docs: DataFrame, training: Training
) -> Iterator[tuple[MaskedModel, DataFrame]]:
    """Yield the trained model and the texts with rare-word tokens. The texts are only readable inside the context."""
    texts = spread(select_texts(deduplicate_by_key(docs)))
    with limit_arrow_batch_size(docs.sparkSession), temporary_work_dir(
        docs.sparkSession
    ) as work_dir:
        model = _initialize_model(texts, training)
        texts = materialize_to_parquet(
            _with_rare_tokens(texts, model), f"{work_dir}/texts"
        )
        for epoch, shard_id in np.ndindex(training.epochs, training.averagings):
            shard = texts.where(
                pmod(xxhash64("doc_id", lit(epoch)), lit(training.averagings))
                == shard_id
            )
            train_fn = partial(
                _train_replica,
                network=_NetworkState.of(model),
                training=training,
                epoch=epoch,
            )
            replicas = shard.mapInArrow(
                train_fn, "place bigint, values array<float>, weight bigint"
            )
            averaged = (
                replicas.repartition("place")
                .mapInArrow(_average_parameters, "place bigint, values array<float>")
                .toArrow()
            )
            if len(averaged):
                model = replace(
                    model,
                    parameters=pc.list_flatten(
                        averaged.sort_by("place")["values"]
                    ).to_numpy(),
                )
        yield model, texts


def _score_texts(texts: DataFrame, model: MaskedModel) -> DataFrame:
    scores = texts.mapInArrow(
        partial(_score_batches, network=_NetworkState.of(model)),
        "doc_id bigint, n_words bigint, log_likelihood double",
    )
    return scores.withColumn(
        "pseudo_perplexity", exp(try_divide(-col("log_likelihood"), "n_words"))
    )


def _initialize_model(texts: DataFrame, training: Training) -> MaskedModel:
    """Rank words by descending count and initialize the model from those counts.

    The out-of-vocabulary token gets a count of 1 so that its probability is nonzero.
    """
    partial_counts = texts.mapInArrow(
        lambda batches: count_codes(
            (tokenize_words(rows["text"]).code for rows in split_batches(batches)),
            _COUNT_BATCH_SIZE,
        ),
        "code bigint, n bigint",
    )
    word_counts = materialize(partial_counts.groupBy("code").agg(F.sum("n").alias("n")))
    # Safe to collect: the distinct counts sum to at most the corpus size N, so there are only O(sqrt(N)) of them.
    histogram = (
        word_counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    counts = histogram["n"].to_numpy()
    words_per_count = histogram["count"].to_numpy()
    is_frequent = col("n") > int(counts @ words_per_count) * training.rare_share
    frequent = (
        word_counts.where(is_frequent)
        .toArrow()
        .sort_by([("n", "descending"), ("code", "ascending")])
    )
    lexicon = texts.sparkSession.sparkContext.broadcast(
        pd.Index(frequent["code"].to_numpy())
    )

    rare = word_counts.where(~is_frequent).select("code", (-col("n")).alias("rarity"))
    ranked = with_row_number(
        rare, ["rarity", "code"], "rank", int(words_per_count.sum()) - len(frequent)
    )
    rare_words = materialize(
        ranked.select(
            "code", (col("rank") - 1 + FIRST_WORD + len(frequent)).alias("token")
        )
    )
    shape, cells = fit_network_shape(
        training.shape, np.r_[0, 1, counts], np.r_[1, 1, words_per_count]
    )
    return MaskedModel(
        shape, lexicon, rare_words, initialize_parameters(shape, cells, training.seed)
    )


def _with_rare_tokens(texts: DataFrame, model: MaskedModel) -> DataFrame:
    """Add a ``rare`` column with the position and token ID of each in-vocabulary word that is not in the lexicon."""
    lexicon_misses = texts.mapInArrow(
        partial(_extract_rare_words, lexicon=model.lexicon),
        "doc_id bigint, position int, code bigint",
    )
    rare_tokens = (
        lexicon_misses.join(model.rare_words, "code").drop("code").repartition("doc_id")
    )
    tokens_by_doc = rare_tokens.groupBy("doc_id").agg(
        collect_list(struct("position", "token")).alias("rare")
    )
    return texts.join(tokens_by_doc, "doc_id", "left")


def _extract_rare_words(
    batches: Iterable[pa.RecordBatch], lexicon: Broadcast[pd.Index]
) -> Iterator[pa.RecordBatch]:
    for rows in split_batches(batches):
        words = tokenize_words(rows["text"])
        rare_idx = np.flatnonzero(lexicon.value.get_indexer(words.code) < 0)
        row_idx = words.row[rare_idx]
        positions = (
            rare_idx - words.row.searchsorted(np.arange(len(rows)))[row_idx]
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(row_idx),
                "position": positions,
                "code": words.code[rare_idx],
            }
        )


@dataclass(frozen=True)
class _NetworkState:
    """The part of a model that is serialized and sent to executors."""

    shape: NetworkShape
    lexicon: Broadcast[pd.Index]
    parameters: np.ndarray

    @classmethod
    def of(cls, model: MaskedModel) -> _NetworkState:
        return cls(model.shape, model.lexicon, model.parameters)


class _ContextWindows:
    """Token IDs for a batch of texts, padded so that context windows never cross document boundaries."""

    def __init__(self, rows: pa.RecordBatch, network: _NetworkState):
        words = tokenize_words(rows["text"])
        radius = network.shape.radius
        lexicon_idx = network.lexicon.value.get_indexer(words.code)
        tokens = np.where(lexicon_idx < 0, UNSEEN, FIRST_WORD + lexicon_idx)
        rare_tokens = rows["rare"].flatten()
        rare_per_doc = pc.list_value_length(rows["rare"]).fill_null(0).to_numpy()
        doc_offsets = np.repeat(
            np.searchsorted(words.row, np.arange(len(rows))), rare_per_doc
        )
        tokens[doc_offsets + rare_tokens.field("position").to_numpy()] = (
            rare_tokens.field("token").to_numpy()
        )
        self.row = words.row
        self._places = np.arange(len(tokens)) + radius * (words.row + 1)
        self._tokens = np.full(len(tokens) + radius * (len(rows) + 1), EDGE)
        self._tokens[self._places] = tokens
        self._shape = network.shape
        self._sides = np.r_[-radius:0, 1 : radius + 1]

    def predict(
        self, parameters: np.ndarray, word_idx: np.ndarray, batch_sizes: np.ndarray
    ) -> Iterator[Prediction]:
        """Yield predictions for the words at ``word_idx``, split by ``batch_sizes``, several batches at a time."""
        batch_offsets = np.r_[0, np.cumsum(batch_sizes)]
        for chunk in iter_chunk_slices(batch_sizes, _PREPARE_BATCH_SIZE):
            bounds = batch_offsets[chunk.start : chunk.stop + 1]
            positions = self._places.take(word_idx[bounds[0] : bounds[-1]])
            contexts = np.stack(
                [self._tokens.take(positions + offset) for offset in self._sides],
                axis=1,
            )
            yield Prediction(
                self._shape,
                parameters,
                contexts,
                self._tokens.take(positions),
                bounds - bounds[0],
            )


def _train_replica(
    batches: Iterable[pa.RecordBatch],
    network: _NetworkState,
    training: Training,
    epoch: int,
) -> Iterator[pa.RecordBatch]:
    """Train for one pass over a partition and yield parameter chunks, with the masked word count as their weight."""
    parameters = aligned_zeros(len(network.parameters), network.parameters.dtype)
    n_masked = 0
    parameters[:] = network.parameters
    optimizer = Adam(parameters, training.learning_rate)
    for rows in split_batches(batches):
        windows = _ContextWindows(rows, network)
        _, positions = ragged_indices(np.bincount(windows.row))
        seeds = mix_hash64(
            mix_hash64(rows["doc_id"].to_numpy().view(np.uint64))
            + np.uint64(training.seed + epoch)
        )
        draws = (
            mix_hash64(mix_hash64(seeds[windows.row] + positions.astype(np.uint64)))
            / 2.0**64
        )
        masked_idx = np.flatnonzero(draws <= training.mask_rate)
        masked_idx = masked_idx[np.argsort(draws[masked_idx])]
        n_steps = max(1, len(masked_idx) // training.batch_size)
        batch_sizes = (len(masked_idx) + np.arange(n_steps)[::-1]) // n_steps
        for prediction in windows.predict(
            parameters, masked_idx, batch_sizes[batch_sizes > 0]
        ):
            for gradient in prediction.gradients():
                optimizer.step(gradient)
        n_masked += len(masked_idx)
    if n_masked:
        offsets = np.arange(0, len(parameters), _PARAMETERS_PER_ROW)
        values = pa.ListArray.from_arrays(
            np.append(offsets, len(parameters)), parameters
        )
        yield pa.record_batch(
            {
                "place": offsets,
                "values": values,
                "weight": np.full(len(offsets), n_masked),
            }
        )


def _average_parameters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each parameter chunk's weighted mean, holding one running sum per chunk regardless of replica count."""
    sums, weights = defaultdict(float), Counter()
    for rows in batches:
        for offset, values, weight in zip(
            rows["place"].to_pylist(), rows["values"], rows["weight"].to_pylist()
        ):
            sums[offset] += values.values.to_numpy().astype(float) * weight
            weights[offset] += weight
    if sums:
        means = [
            (total / weights[offset]).astype(np.float32)
            for offset, total in sums.items()
        ]
        yield pa.record_batch({"place": list(sums), "values": means})


def _score_batches(
    batches: Iterable[pa.RecordBatch], network: _NetworkState
) -> Iterator[pa.RecordBatch]:
    for rows in split_batches(batches):
        windows = _ContextWindows(rows, network)
        word_idx = np.arange(len(windows.row))
        predictions = windows.predict(
            network.parameters,
            word_idx,
            np.diff(word_idx[::_SCORE_BATCH_SIZE], append=len(word_idx)),
        )
        log_probs = np.concatenate(
            [
                np.empty(0),
                *(prediction.log_probabilities() for prediction in predictions),
            ]
        )
        n_words, log_likelihoods = (
            np.bincount(windows.row, weights, len(rows))
            for weights in (None, log_probs)
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_words": n_words,
                "log_likelihood": log_likelihoods.astype(float),
            }
        )
