"""Toxicity classifier: mean-pooled subword embeddings followed by a linear softmax layer.

The embeddings and the softmax layer are trained jointly. An unseen, misspelt insult still shares
character n-grams, and therefore embeddings, with known ones. A few words can make a long text
toxic, so only subwords associated with toxic examples get an embedding. The rest count as zero,
which prevents overfitting to rare words in clean texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightmiles.llm import ragged, shingles
from nightmiles.llm.corpus import drop_documents, store, select_texts
from nightmiles.llm.subwords import BUCKET_BITS, SubwordBags
from nightmiles.session import materialize, repartition_for_compute

THRESHOLD = 0.7

# Additive smoothing: a pseudocount for both classes that shrinks rare subwords' log ratios towards 0.
_SMOOTHING = 2.0
_MIN_LOG_RATIO = 1.0
_WEIGHT_DECAY = 1e-3
_LEARNING_RATE = 0.1
_CHUNK_BYTES = 1 << 20
_SHINGLE_WIDTH = 5
_N_MINHASHES = 15
_BAGS_SCHEMA = "digest BINARY, toxic INT, places BINARY, shares BINARY"

# Maps the log odds (one per subword, then the bias) to the gradient of the cross-entropy loss.
_GradientFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A trained model: one ``embeddings`` row per ``vocabulary`` bucket, plus the softmax layer."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic.

        Texts that are null or have no words are scored from the bias alone. Duplicate rows are each
        scored. Rows without an id are dropped, other columns are ignored, and empty input gives
        empty output.
        """
        # Mean pooling and the softmax layer's projection are both linear, so project first.
        projected = self.embeddings @ np.diff(self.weights)[:, 0]
        vocabulary = self.vocabulary
        bias = np.diff(self.bias)

        def score_batches(batches: ragged.Batches) -> Iterator[pa.RecordBatch]:
            log_odds = np.zeros(1 << BUCKET_BITS, np.float32)
            log_odds[vocabulary] = projected
            for chunk in ragged.chunk_batches(batches, "text", _CHUNK_BYTES):
                bags = SubwordBags.of(chunk["text"])
                mean = bags.totals(log_odds) / np.maximum(bags.totals(), 1)
                scores = (1 + np.tanh((mean + bias) / 2)) / 2
                yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

        return select_texts(docs).mapInArrow(
            score_batches, "doc_id BIGINT, score DOUBLE"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Drop all rows of any id with a text scoring at least ``threshold``. Keeps all columns."""
        return drop_documents(
            docs, self.score(docs).filter(F.col("score") >= threshold)
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    dimensions: int = 8,
    steps: int = 300,
    collect_bytes: int = 64 << 20,
) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    Training uses at most ``max_examples`` distinct labelled texts, untruncated and sampled by hash.
    Executors convert each to the relative frequencies of its in-vocabulary subwords. If these fit
    in ``collect_bytes``, they are collected to the driver. Otherwise the gradients are summed on
    the executors, which costs one job per step and gives the same model up to rounding.

    Null labels are ignored, an id or text with conflicting labels counts as toxic, and a label
    applies to all texts with its id. Unless both classes are present, all texts get the same score:
    close to the only label seen, or 0.5 if there are no labels.
    """
    examples = _sample_examples(select_texts(docs), labels, max_examples)
    vocabulary, log_ratios = _select_toxic_subwords(examples)
    bags = store(
        examples.mapInArrow(partial(_to_subword_bags, vocabulary), _BAGS_SCHEMA), "bags"
    )
    (n_bytes,) = bags.selectExpr(
        "coalesce(sum(length(places) + length(shares)), 0)"
    ).first()
    if n_bytes <= collect_bytes:
        gradient_fn = _make_gradient_fn(bags.toArrow().sort_by("digest"))
    else:
        gradient_fn = partial(
            _compute_distributed_gradients,
            materialize(repartition_for_compute(bags, "digest")),
        )
    # Scale each embedding by its squared log ratio, so weight decay penalizes predictive subwords
    # less, and a subword that makes up one percent of a text can determine its class.
    scales = 100 * log_ratios**2
    embeddings, weights, bias = _fit_with_adam(gradient_fn, scales, dimensions, steps)
    return ToxicityModel(vocabulary, embeddings * scales[:, None], weights, bias)


def _collect_sorted_arrays(small_df: DataFrame) -> list[np.ndarray]:
    table = small_df.toArrow().sort_by(
        [(name, "ascending") for name in small_df.columns]
    )
    return [column.to_numpy() for column in table.columns]


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``(digest, toxic, text)`` rows, deduplicating first so each text counts once."""
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").filter(
        "toxic IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    digest = F.unhex(F.sha2("text", 256))
    labelled = texts.select("doc_id", digest.alias("digest")).join(
        valid_labels, "doc_id"
    )
    deduplicated = labelled.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    sampled = materialize(deduplicated.orderBy("digest").limit(max_examples))
    examples = texts.join(F.broadcast(sampled), "doc_id").filter(
        digest == F.col("digest")
    )
    examples = repartition_for_compute(examples, "digest").groupBy("digest", "toxic")
    return store(examples.agg(F.max("text").alias("text")), "examples")


def _select_toxic_subwords(examples: DataFrame) -> list[np.ndarray]:
    """Return the buckets overrepresented in toxic texts and their toxic-to-clean log rate ratios."""

    def count_buckets(batches: ragged.Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS))
        for chunk in ragged.chunk_batches(batches, "text", _CHUNK_BYTES):
            bags = SubwordBags.of(chunk["text"])
            text_indices, word_indices, _ = bags.word_counts()
            for label, class_counts in enumerate(counts):
                weights = chunk["weight"].to_numpy() * (
                    chunk["toxic"].to_numpy() == label
                )
                doc_frequencies = np.bincount(word_indices, weights[text_indices])
                np.add.at(class_counts, bags.buckets, doc_frequencies[bags.owners])
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
        )

    weighted = examples.join(
        F.broadcast(_compute_near_duplicate_weights(examples)), "digest"
    )
    counts = weighted.mapInArrow(
        count_buckets, "bucket BIGINT, clean DOUBLE, toxic DOUBLE"
    )
    counts = materialize(
        counts.groupBy("bucket").sum("clean", "toxic").toDF(*counts.columns)
    )
    (class_ratio,) = counts.selectExpr("try_divide(sum(toxic), sum(clean))").first()
    log_ratio = F.log(
        (F.col("toxic") + _SMOOTHING) / (F.col("clean") * class_ratio + _SMOOTHING)
    )
    log_ratio = counts.select("bucket", log_ratio.alias("leaning")).filter(
        f"leaning >= {_MIN_LOG_RATIO}"
    )
    return _collect_sorted_arrays(log_ratio)


def _compute_near_duplicate_weights(examples: DataFrame) -> DataFrame:
    """Give each example that has words a ``weight``, so each near-duplicate group sums to about 1.

    Unweighted, a large group would dominate its class's subword rates and dilute all other texts.
    """

    def compute_minhashes(batches: ragged.Batches) -> Iterator[pa.RecordBatch]:
        for chunk in ragged.chunk_batches(batches, "text", _CHUNK_BYTES):
            hashes, offsets = shingles.shingle_sets(chunk["text"], _SHINGLE_WIDTH)
            non_empty = np.flatnonzero(np.diff(offsets))
            keys = chunk.select(["digest", "toxic"]).take(non_empty)
            for multiplier in shingles.mix64(
                np.arange(_N_MINHASHES, dtype=np.uint64)
            ) | np.uint64(1):
                minhashes = np.minimum.reduceat(hashes * multiplier, offsets[non_empty])
                yield keys.append_column("minhash", pa.array(minhashes.view(np.int64)))

    hashed = examples.mapInArrow(
        compute_minhashes, "digest BINARY, toxic INT, minhash BIGINT"
    )
    hashed = hashed.withColumn(
        "n_alike", F.count("*").over(Window.partitionBy("toxic", "minhash"))
    )
    # Binary fractions sum exactly, so the model does not depend on task order.
    weight = F.ceil(2**16 / F.median("n_alike")) / 2**16
    return materialize(hashed.groupBy("digest").agg(weight.alias("weight")))


def _to_subword_bags(
    vocabulary: np.ndarray, batches: ragged.Batches
) -> Iterator[pa.RecordBatch]:
    """Encode examples as ``vocabulary`` indices (``places``) and relative frequencies (``shares``)."""
    for chunk in ragged.chunk_batches(batches, "text", _CHUNK_BYTES):
        text_indices, vocab_indices, frequencies = SubwordBags.of(chunk["text"]).shares(
            vocabulary
        )
        offsets = np.searchsorted(text_indices, np.arange(len(chunk) + 1))
        yield pa.record_batch(
            {
                "digest": chunk["digest"],
                "toxic": chunk["toxic"],
                "places": ragged.to_binary(vocab_indices.astype("<i4"), offsets),
                "shares": ragged.to_binary(frequencies.astype("<f4"), offsets),
            }
        )


def _make_gradient_fn(bags: pa.Table | pa.RecordBatch) -> _GradientFn:
    """Return a function that computes the loss gradient summed over these examples."""
    vocab_indices, offsets = ragged.from_binary(bags["places"], "<i4")
    frequencies, _ = ragged.from_binary(bags["shares"], "<f4")
    example_indices = ragged.row_numbers(offsets)
    labels = bags["toxic"].to_numpy()

    def compute_gradients(log_odds: np.ndarray) -> np.ndarray:
        mean = np.bincount(
            example_indices, frequencies * log_odds[vocab_indices], len(labels)
        )
        errors = (1 + np.tanh((mean + log_odds[-1]) / 2)) / 2 - labels
        subword_grads = np.bincount(
            vocab_indices, frequencies * errors[example_indices], len(log_odds) - 1
        )
        return np.append(subword_grads, errors.sum())

    return compute_gradients


def _compute_distributed_gradients(bags: DataFrame, log_odds: np.ndarray) -> np.ndarray:
    """Sum the loss gradient over a DataFrame of examples, collecting only the sums to the driver."""
    broadcast_log_odds = bags.sparkSession.sparkContext.broadcast(log_odds)
    partial_grads = bags.mapInArrow(
        partial(_compute_partial_gradients, broadcast_log_odds),
        "place BIGINT, slope DOUBLE",
    )
    indices, sums = _collect_sorted_arrays(partial_grads.groupBy("place").sum("slope"))
    broadcast_log_odds.destroy()
    return np.bincount(indices, sums, len(log_odds))


def _compute_partial_gradients(
    log_odds: Broadcast, batches: ragged.Batches
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(len(log_odds.value))
    for chunk in ragged.chunk_batches(batches, "places"):
        sums += _make_gradient_fn(chunk)(log_odds.value)
    indices = np.flatnonzero(sums)
    yield pa.record_batch({"place": indices, "slope": sums[indices]})


def _fit_with_adam(
    gradient_fn: _GradientFn, scales: np.ndarray, dimensions: int, steps: int
) -> list[np.ndarray]:
    """Minimize cross-entropy jointly over the embeddings, softmax weights and bias using Adam."""
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.01, (len(scales), dimensions))
    weights = rng.normal(0, 1, (dimensions, 2))
    bias = np.zeros(2)
    parameters = [embeddings, weights, bias]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    # A two-class softmax depends only on the toxic logit minus the clean logit.
    signs = np.array([-1.0, 1.0])

    for step in range(1, steps + 1):
        subword_logits = embeddings @ weights
        log_odds_grads = gradient_fn(
            np.append(scales * (subword_logits @ signs), bias @ signs)
        )
        logit_grads = (
            np.outer(scales * log_odds_grads[:-1], signs)
            + _WEIGHT_DECAY * subword_logits
        )
        gradients = [
            logit_grads @ weights.T,
            embeddings.T @ logit_grads,
            log_odds_grads[-1] * signs,
        ]
        # Without normalization, early gradients would dwarf weight decay in Adam's moment estimates,
        # and the many subwords of a passage shared by toxic texts would keep oversized embeddings.
        grad_norm = np.sqrt(sum(np.sum(gradient**2) for gradient in gradients)) or 1.0
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            gradient /= grad_norm
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9
            param -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / denominator
    return parameters
