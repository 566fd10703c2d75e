"""Quality classifier learned from trusted positives and unlabelled text.

Labelled good documents are the positives; everything else is unlabelled, a
mixture of good and bad text.  With the share of good text (the class prior)
estimated, the risk of a classifier on the unseen negatives can be written as
its risk on the unlabelled text minus the positives' part.  That estimate must
not fall below zero, so the training minimises the non-negative form: where the
negative part turns negative, the step goes the other way.

The classifier is a small network over features of the whole text: how often
each byte value occurs, and how much of the text repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.functions.shipping import ship_by_value
from shopcast.llm.arrays import hash_below, held_out, utf8_view
from shopcast.llm.words import SPACED, blocks, split_words

ship_by_value(__name__)

N_FEATURES = 256 + 5
GOOD = 0.3   # score from which a document counts as good

_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class QualityModel:
    """Feature scaling and the weights of one hidden layer."""

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float


def _distinct_share(hashes: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """Share of different values among each text's values (1 where it has none)."""
    total = np.bincount(owner, minlength=n_texts)
    with np.errstate(over="ignore"):
        mixed = (hashes ^ (owner.astype(np.uint64) * _MIX))
        mixed ^= mixed >> np.uint64(32)
    order = np.argsort(mixed)
    ranked, ranked_owner = mixed[order], owner[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]]) if len(ranked) else np.zeros(0, bool)
    different = np.bincount(ranked_owner[new], minlength=n_texts)
    return np.where(total > 0, different / np.maximum(total, 1), 1.0)


def text_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Feature matrix, one row per text: root frequencies of byte values, repetition and size."""
    out = np.zeros((len(bounds) - 1, N_FEATURES), np.float32)
    for lo, hi in blocks(bounds):
        part, cuts, n = data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo], hi - lo
        size = np.diff(cuts)
        counts = np.bincount(np.repeat(np.arange(n) * 256, size) + part, minlength=n * 256).reshape(n, 256)
        out[lo:hi, :256] = np.sqrt(counts / np.maximum(size, 1)[:, None])
        words = split_words(part, cuts, SPACED)
        n_words = np.bincount(words.owner, minlength=n)
        with np.errstate(over="ignore"):
            place = np.arange(len(words.joined)) - np.repeat(words.start - 1, words.end - words.start + 1)
            letters = (words.joined.astype(np.uint64) + np.uint64(1)) * (place.astype(np.uint64) * _MIX + np.uint64(1))
            letters ^= letters >> np.uint64(31)
            word = np.add.reduceat(letters * _MIX, words.start - 1) if len(words.start) else np.zeros(0, np.uint64)
            pair = word[:-1] * np.uint64(3) + word[1:]
        inside = words.owner[1:] == words.owner[:-1]
        repeated = np.bincount(words.owner[1:][inside & (word[1:] == word[:-1])], minlength=n)
        out[lo:hi, 256] = _distinct_share(word, words.owner, n)
        out[lo:hi, 257] = _distinct_share(pair[inside], words.owner[1:][inside], n)
        out[lo:hi, 258] = repeated / np.maximum(n_words, 1)
        out[lo:hi, 259] = np.log1p(n_words)
        out[lo:hi, 260] = np.log1p(size / np.maximum(n_words, 1))
    return out


def _logits(model: QualityModel, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ model.hidden + model.hidden_bias)
    return hidden, hidden @ model.out + model.out_bias


def score_features(model: QualityModel, features: np.ndarray) -> np.ndarray:
    """Probability of good quality for each feature row."""
    _, z = _logits(model, np.clip((features - model.centre) / model.spread, -8, 8))
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, units: int = 16,
                            steps: int = 480, batch: int = 1024, rate: float = 0.003, decay: float = 1e-3,
                            seed: int = 11) -> QualityModel:
    """Minimise the non-negative unbiased risk (logistic loss) over both feature matrices."""
    rng = np.random.default_rng(seed)
    everything = np.concatenate([positive, unlabelled])
    centre, spread = everything.mean(axis=0), everything.std(axis=0) + 0.01
    positive, unlabelled = (np.clip((m - centre) / spread, -8, 8).astype(np.float32) for m in (positive, unlabelled))
    model = QualityModel(centre, spread, (rng.normal(0, 1, (everything.shape[1], units)) / 16).astype(np.float32),
                         np.zeros(units, np.float32), (rng.normal(0, 1, units) / 4).astype(np.float32), 0.0)
    weights = [model.hidden, model.hidden_bias, model.out, np.zeros(1, np.float32)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        some_p = rng.integers(0, len(positive), batch // 3)
        some_u = rng.integers(0, len(unlabelled), batch)
        x = np.concatenate([positive[some_p], unlabelled[some_u]])
        is_p = np.arange(len(x)) < len(some_p)
        hidden, z = _logits(model, x)
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_negative = np.logaddexp(0, z)
        below = as_negative[~is_p].mean() - prior * as_negative[is_p].mean()
        # Gradients of the positive part and of the (signed) negative part.
        d_positive = np.where(is_p, prior * (p - 1) / len(some_p), 0)
        d_negative = np.where(is_p, -prior * p / len(some_p), p / len(some_u))
        dz = d_positive + d_negative if below >= 0 else -d_negative
        d_hidden = np.outer(dz, model.out) * (1 - hidden * hidden)
        grads = [x.T @ d_hidden + decay * model.hidden, d_hidden.sum(axis=0), hidden.T @ dz + decay * model.out,
                 np.array([dz.sum()])]
        for w, g, m, v in zip(weights, grads, mean, square):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        model.out_bias = float(weights[3][0])
    return model


@F.arrow_udf(T.ArrayType(T.FloatType()))
def features_of(texts: pa.Array) -> pa.Array:
    """Feature row of each text."""
    rows = text_features(*utf8_view(texts))
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * N_FEATURES, pa.array(rows.ravel()))


def predict_quality(model: QualityModel, text: Column) -> Column:
    """Score between 0 and 1 for a text column; null and empty texts are scored as texts without words."""
    @F.arrow_udf("double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score_features(model, text_features(*utf8_view(texts))).astype(np.float64))
    return predict(text)


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_positive: int = 4000, max_unlabelled: int = 8000,
                      **settings) -> QualityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``), held-out documents excluded.

    About ``max_positive`` documents labelled 1 and ``max_unlabelled`` documents
    taken without regard to labels, both chosen by a hash of their id, are
    turned into features by the tasks; only features reach the driver.  The
    class prior is the share of 1 among all labels that may be learned from.
    """
    trusted = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    n_labels, n_good = trusted.agg(F.count("*"), F.coalesce(F.sum(F.col("quality").cast("long")), F.lit(0))).first()
    prior = min(0.99, max(0.01, n_good / n_labels)) if n_labels else 0.5
    open_docs = docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text")
    n_docs = open_docs.select("doc_id").count()
    good = trusted.where((F.col("quality") == 1) & hash_below(F.col("doc_id"), max_positive / max(1, n_good)))

    def features(rows: DataFrame) -> np.ndarray:
        found = sorted(rows.select("doc_id", features_of("text").alias("x")).toArrow().to_pylist(),
                       key=lambda r: (r["doc_id"], r["x"]))
        return np.array([r["x"] for r in found], np.float32).reshape(-1, N_FEATURES)

    positive = features(open_docs.join(good.select("doc_id").distinct(), "doc_id", "left_semi"))
    unlabelled = features(open_docs.where(hash_below(F.concat(F.col("doc_id").cast("string"), F.lit("u")),
                                                     max_unlabelled / max(1, n_docs))))
    if not len(positive) or not len(unlabelled):
        flat = np.zeros(N_FEATURES, np.float32)
        return QualityModel(flat, flat + 1, np.zeros((N_FEATURES, 1), np.float32), np.zeros(1), np.zeros(1),
                            float(np.log(prior / (1 - prior))))
    return fit_positive_unlabelled(positive, unlabelled, prior, **settings)
