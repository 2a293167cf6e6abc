"""A bag-of-subwords toxicity classifier based on fastText (Joulin et al., 2017).

A text is represented by the mean of its character n-gram embeddings, which feeds a linear softmax
layer. Both are trained jointly. An unseen misspelling still shares most of its n-grams, and
therefore its embeddings, with the original word.

Spark draws a bounded sample of the labelled texts, converts them to n-gram bags, and computes each
n-gram's document frequency per class. Only n-grams associated with the toxic class get their own
embedding; all others map to the zero vector. This feature selection stops the noise in a long text
from masking a few toxic terms, and keeps the training problem small enough for NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, explode, xxhash64

from cohortwise.errors import InvalidParameterError
from cohortwise.functions.sql import aggregate, derive, project
from cohortwise.llm.batches import map_text_batches
from cohortwise.llm.columns import TEXT, bounded_sample
from cohortwise.llm.optimizer import minimize
from cohortwise.llm.subwords import NUM_BUCKETS, build_ngram_bags, mean_bucket_values
from cohortwise.operators.validation import require_columns
from cohortwise.workspace import checkpoint, repartition_for_compute

# Selected n-grams must have G-test p < 0.01 and be at least e times as common in the toxic class.
MIN_G_STATISTIC = 6.63
MIN_LOG_RATIO = 1.0

_LEARNING_RATE = 0.05
_NGRAMS_PER_TEXT = 1000


@dataclass(frozen=True)
class TrainingSettings:
    """Training sample limits and model hyperparameters.

    At most ``max_examples`` labels are sampled by hash. The sample is reduced further if it has
    more than ``max_entries`` (text, n-gram) pairs across the ``max_subwords`` embedded n-grams.
    """

    max_examples: int = 30_000
    max_entries: int = 4_000_000
    max_subwords: int = 50_000
    dimensions: int = 16
    steps: int = 200
    penalty: float = 0.1
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.max_examples <= 1_000_000:
            raise InvalidParameterError(
                "The sample must hold from one to a million labels."
            )


DEFAULT_SETTINGS = TrainingSettings()


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: one ``embeddings`` row per entry in ``buckets``, plus softmax weights and bias."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text uses only the bias."""
        # The logits are linear in the mean embedding, so each bucket's margin can be precomputed.
        margins = np.zeros(NUM_BUCKETS, np.float32)
        margins[self.buckets] = np.diff(self.embeddings @ self.output).ravel()
        broadcast_margins = SparkSession.active().sparkContext.broadcast(margins)
        intercept = float(self.bias[1] - self.bias[0])

        def predict_proba(texts: list[bytes]) -> np.ndarray:
            return np.exp(
                -np.logaddexp(
                    0, -intercept - mean_bucket_values(texts, broadcast_margins.value)
                )
            )

        return map_text_batches(text, predict_proba, "double")


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = DEFAULT_SETTINGS
) -> ToxicityModel:
    """Train a classifier on ``text`` from ``docs`` and ``toxic`` from ``labels``, joined on ``doc_id``.

    Labels other than 0 and 1, and labels without a matching document, are dropped. Examples are
    deduplicated by text and label. If either class is missing, the model predicts the smoothed
    fraction of toxic labels for every text, which is 1/3 when there are no labels.
    """
    require_columns(docs, ["doc_id", "text"])
    require_columns(labels, ["doc_id", "toxic"])
    valid_labels = project(labels, "doc_id", toxic="try_cast(toxic AS DOUBLE)").filter(
        "toxic IN (0, 1)"
    )
    sampled_labels = broadcast(bounded_sample(valid_labels, settings.max_examples))
    labelled = (
        project(docs, "doc_id", text=TEXT).join(sampled_labels, "doc_id").drop("doc_id")
    )
    examples = checkpoint(repartition_for_compute(labelled.distinct(), "text"))
    num_clean, num_toxic = examples.selectExpr(
        "count_if(toxic = 0)", "count_if(toxic = 1)"
    ).first()
    buckets, feature_scores = _select_toxic_subwords(
        examples, num_clean, num_toxic, settings.max_subwords
    )
    log_prior = np.log([num_clean + 2, num_toxic + 1])
    if not len(buckets):
        dim = settings.dimensions
        return ToxicityModel(buckets, np.zeros((0, dim)), np.zeros((dim, 2)), log_prior)
    sample = _build_training_bags(examples, buckets, settings.max_entries)
    return ToxicityModel(buckets, *_fit(sample, feature_scores, log_prior, settings))


def _select_toxic_subwords(
    examples: DataFrame, num_clean: int, num_toxic: int, max_subwords: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most strongly associated with the toxic class, and their scores."""
    buckets = map_text_batches(
        "text", lambda texts: [ids for ids, _ in build_ngram_bags(texts)], "array<int>"
    )
    doc_counts = aggregate(
        examples.select("toxic", explode(buckets).alias("bucket")),
        ["bucket"],
        in_toxic="count_if(toxic = 1)",
        in_clean="count_if(toxic = 0)",
    )
    total = f"{num_clean + num_toxic}D"
    doc_freq = "(in_toxic + in_clean)"
    cells = [
        (
            (count, class_size, doc_freq)
            if present
            else (f"({class_size} - {count})", class_size, f"({total} - {doc_freq})")
        )
        for (count, class_size), present in product(
            [("in_toxic", num_toxic), ("in_clean", num_clean)], [True, False]
        )
    ]
    terms = (
        f"if({n} > 0, {n} * ln({n} * {total} / {a} / {b}), 0)" for n, a, b in cells
    )
    stats = derive(
        doc_counts.filter("in_toxic > 1"),
        g=f"2 * ({' + '.join(terms)})",
        log_ratio=f"ln((in_toxic + 0.5D) / {num_toxic + 1} / (in_clean + 0.5D) * {num_clean + 1})",
    )
    significant = stats.filter(
        f"g >= {MIN_G_STATISTIC} AND log_ratio >= {MIN_LOG_RATIO}"
    )
    scored = project(significant, "bucket", strength="g * log_ratio")
    top_features = (
        scored.orderBy(desc("strength"), "bucket").limit(max_subwords).toArrow()
    )
    return top_features["bucket"].to_numpy(), top_features["strength"].to_numpy()


def _build_training_bags(
    examples: DataFrame, buckets: np.ndarray, max_entries: int
) -> pa.Table:
    """Collect each example's label, embedding indices (``rows``) and n-gram frequencies (``shares``)."""

    def featurize(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        bucket_to_row = np.full(NUM_BUCKETS, -1, np.int32)
        bucket_to_row[buckets] = np.arange(len(buckets))
        indexed = (
            (bucket_to_row[ids], frequencies)
            for ids, frequencies in build_ngram_bags(texts)
        )
        return [
            (rows[rows >= 0], frequencies[rows >= 0]) for rows, frequencies in indexed
        ]

    bag = map_text_batches(
        "text", featurize, "struct<rows: array<int>, shares: array<float>>"
    )
    bags = checkpoint(
        examples.select("toxic", xxhash64("*").alias("draw"), bag.alias("bag"))
    )
    sizes = project(bags, "draw", entries="size(bag.rows)").toArrow().sort_by("draw")
    num_examples = np.searchsorted(
        np.cumsum(sizes["entries"].to_numpy()), max_entries, "right"
    )
    sample = bags.filter(col("draw") <= sizes["draw"][max(num_examples, 1) - 1].as_py())
    return sample.select("draw", "toxic", "bag.*").toArrow().sort_by("draw")


def _fit(
    sample: pa.Table,
    feature_scores: np.ndarray,
    log_prior: np.ndarray,
    settings: TrainingSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimize L2-regularized cross-entropy jointly over the embeddings, output weights and bias."""
    labels = sample["toxic"].to_numpy()
    row_lists = sample["rows"].combine_chunks()
    text_indices = row_lists.value_parent_indices().to_numpy()
    rows = row_lists.flatten().to_numpy()
    # Scale embeddings by feature score, so that spurious n-grams are regularized more heavily.
    scales = _NGRAMS_PER_TEXT * feature_scores / feature_scores.max()
    features = sample["shares"].combine_chunks().flatten().to_numpy() * scales[rows]

    def compute_gradients(embeddings: np.ndarray, output: np.ndarray, bias: np.ndarray):
        margins = np.diff(embeddings @ output).ravel()
        log_odds = (
            np.bincount(text_indices, features * margins[rows], len(labels))
            + bias[1]
            - bias[0]
        )
        errors = np.exp(-np.logaddexp(0, -log_odds)) - labels
        logit_grads = np.outer(
            np.bincount(rows, features * errors[text_indices], len(scales)), [-1, 1]
        )
        return (
            logit_grads @ output.T + settings.penalty * embeddings,
            embeddings.T @ logit_grads + settings.penalty * output,
            errors.sum() * np.array([-1, 1]),
        )

    rng = np.random.default_rng(settings.seed)
    dim = settings.dimensions
    initial_params = (
        rng.normal(0, 0.01, (len(scales), dim)),
        rng.normal(0, 0.2, (dim, 2)),
        log_prior,
    )
    embeddings, output, bias = minimize(
        compute_gradients, initial_params, settings.steps, _LEARNING_RATE
    )
    return embeddings * scales[:, None], output, bias
