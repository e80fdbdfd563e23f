"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only DataFrame functions.

Each source gets a word budget, which is filled first with full passes over the source (*epochs*). The remainder is a
weighted sample without replacement: each document draws an exponential sampling key divided by its quality, and
documents are selected in key order until their cumulative size reaches the remainder. Draws are hashes of the IDs, so
reruns and task retries are deterministic. Cumulative sizes are computed per key range, so a skewed source is
distributed across many tasks.

A null source is treated as a separate source. Null or empty text has size 0 and is never selected. Null, NaN and
non-positive qualities sort last, and ties are broken by ``doc_id``. The subpackage's conventions otherwise apply.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    least,
    lit,
    log,
    log1p,
    regexp_extract_all,
    sequence,
    struct,
    try_divide,
    when,
)

from swipewatch.functions.draws import uniform
from swipewatch.functions.numeric import null_if_missing
from swipewatch.llm.corpus import deduplicate_by_key, empty_if_null
from swipewatch.operators.bounded import SizedLookup
from swipewatch.operators.ordering import (
    RunningCount,
    RunningSum,
    with_running_aggregates,
)
from swipewatch.session import materialize, spread


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence that is cycled over the
    sources in code point order, nulls last. The overall budget is ``total`` times the corpus word count. Each source is
    capped at ``max_epochs`` times its own word count, and the excess is redistributed to the other sources. ``quality``
    names a column of document weights. If it is unset, documents are weighted by lexical diversity.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    total: float = 1.5
    max_epochs: float = 2
    quality: str | None = None
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its figures can be negative."
            )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each document's ``size``, ``taken`` words, ``copies``, ``source``, ``source_size`` and source ``target``.

    Documents are never split, so a source can miss its target by up to half a document.
    """
    plan = _sample_keys(
        _with_sampling_keys(deduplicate_by_key(docs), config), config
    ).withColumn("copies", _copy_count())
    words_taken = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", words_taken, "copies", "source"
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mixed corpus with one row per document copy, numbered from 1 in ``epoch`` (overwritten if present).

    A source's sample contains every document up to its last selected key. Each document's key is recomputed and
    compared with that cutoff, which avoids joining the plan to the texts.
    """
    keyed_docs = _with_sampling_keys(deduplicate_by_key(docs), config)
    sort_key = struct("key", "doc_id")
    agg_exprs = F.max("epochs").alias("epochs"), F.max(
        when(col("in_rest"), sort_key)
    ).alias("last")
    cutoffs = SizedLookup(
        _sample_keys(keyed_docs, config).groupBy("source").agg(*agg_exprs), ["source"]
    )
    flagged_docs = cutoffs.attach(keyed_docs).withColumn(
        "in_rest", coalesce(sort_key <= col("last"), lit(False))
    )
    epochs = when(col("copies") > 0, sequence(lit(1), "copies"))
    copies = flagged_docs.withColumn("copies", _copy_count()).select(
        "row", explode(epochs).alias("epoch")
    )
    return copies.select(col("row").dropFields("epoch").alias("row"), "epoch").select(
        "row.*", "epoch"
    )


def compute_source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count to a DataFrame of ``source`` and ``source_size``.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. Assuming that all preceding sources
    are capped, each source gives a candidate rate of remaining words per unit of remaining weight. The rate increases
    as long as that assumption holds, so the correct rate is the maximum.
    """
    weighted = _with_weights(source_sizes, config.weights)
    cap = when(
        col("weight") > 0, col("source_size") * float(config.max_epochs)
    ).otherwise(0.0)
    sources = materialize(
        weighted.withColumns({"cap": cap, "full_at": try_divide(cap, "weight")})
    )
    total_words, total_weight = (
        value or 0
        for value in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )
    running_sums = {"caps": RunningSum("cap"), "used": RunningSum("weight")}
    cumulative = with_running_aggregates(
        sources.filter("weight > 0"), running_sums, ["full_at", "source"]
    )
    rate = cumulative.agg(
        F.max(
            try_divide(
                config.total * total_words - col("caps"), total_weight - col("used")
            )
        )
    ).first()[0]
    return sources.select(
        "source",
        "source_size",
        least("cap", col("weight") * (rate or 0.0)).alias("target"),
    )


def _with_weights(
    source_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return source_sizes.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    ranked = with_running_aggregates(
        source_sizes.withColumn("unnamed", isnull("source")),
        {"rank": RunningCount()},
        ["unnamed", "source"],
    )
    return ranked.withColumn(
        "weight",
        lit(list(map(float, weights)))[(col("rank") % len(weights)).cast("int")],
    )


def _sample_keys(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add the source's size, target and full ``epochs`` to each key, and flag the remainder sample as ``in_rest``."""
    keyed_docs = materialize(keyed_docs.drop("row"))
    source_sizes = materialize(
        keyed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    cumulative = with_running_aggregates(
        keyed_docs, {"before": RunningSum("size")}, ["key", "doc_id"], ["source"]
    )

    size = col("size")
    source_size = col("source_size")
    target = col("target")
    epochs = floor(try_divide(target, source_size))
    in_remainder = col("before") + size / 2 <= target - epochs * source_size
    with_targets = SizedLookup(
        compute_source_targets(source_sizes, config), ["source"]
    ).attach(cumulative)
    return with_targets.withColumns({"epochs": epochs, "in_rest": in_remainder})


def _copy_count() -> Column:
    return (
        when(col("size") > 0, col("epochs") + col("in_rest").cast("int"))
        .otherwise(0)
        .cast("int")
    )


def _with_sampling_keys(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document as a ``row`` struct, with its ``doc_id``, ``source``, ``size`` and sampling ``key``."""
    input_quality = null_if_missing(config.quality) if config.quality else lit(None)
    words = regexp_extract_all(empty_if_null("text"), lit(r"\S+"), 0).alias("words")
    size = F.size("words").cast("long")
    # Use Herdan's C (log type-token ratio), which unlike the plain ratio barely depends on document length.
    lexical_diversity = try_divide(log1p(F.size(array_distinct("words"))), log1p(size))
    quality = col("given") if config.quality else lexical_diversity
    sampling_key = when(
        col("quality") > 0, -log(uniform(col("doc_id"), config.seed)) / col("quality")
    )
    return (
        spread(docs)
        .select(
            struct("*").alias("row"),
            "doc_id",
            col("source").cast("string"),
            words,
            input_quality.alias("given"),
        )
        .select("row", "doc_id", "source", size.alias("size"), quality.alias("quality"))
        .select(
            "row",
            "doc_id",
            "source",
            "size",
            sampling_key.otherwise(float("inf")).alias("key"),
        )
    )
