"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text in both directions, labels every
byte position with a distribution over the languages, and a document's
language is the one with the highest mean probability over all positions.
It is trained here, in numpy, by backpropagation through time on windows cut
from a bounded sample of labelled documents; the trained weights are a few
kilobytes and travel to the tasks with the scoring function.

Texts are read whole: they are cut into fixed windows that run through the
network side by side, so a long text costs many windows, not a long loop, and
memory stays bounded by the number of windows in flight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.functions.shipping import ship_by_value
from shopcast.llm.arrays import hash_below, held_out, utf8_view

ship_by_value(__name__)

UNDETERMINED = "und"
WINDOW = 128        # bytes that pass through the network as one sequence
LANES = 2048        # windows that run side by side
HIDDEN = 8          # units per direction

RESULT = "struct<lang_pred:string,score:double>"


@dataclass
class ByteGru:
    """Weights of both directions (first axis) and the shared output layer.

    ``table`` holds each byte value's contribution to the update, reset and
    candidate gates, ``mix`` the recurrent weights, ``out`` the output layer.
    Update and reset gates use the piecewise-linear sigmoid ``clip(x, 0, 1)``.
    """

    languages: list[str]
    table: np.ndarray   # 2 x 3H x 256
    mix: np.ndarray     # 2 x 3H x H
    out: np.ndarray     # K x 2H
    bias: np.ndarray    # K


def _start(languages: list[str], hidden: int, rng: np.random.Generator) -> ByteGru:
    k = len(languages)
    table = rng.normal(0, 0.3, (2, 3 * hidden, 256))
    table[:, :2 * hidden] += 0.5
    return ByteGru(languages, table.astype(np.float32),
                   rng.normal(0, 0.3, (2, 3 * hidden, hidden)).astype(np.float32),
                   rng.normal(0, 0.3, (k, 2 * hidden)).astype(np.float32), np.zeros(k, np.float32))


def _run(net: ByteGru, bytes_: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states (T x 2H x B) of windows given as a T x B matrix of byte values."""
    steps, lanes = bytes_.shape
    h3 = net.mix.shape[1]
    h = h3 // 3
    state = np.zeros((2, h, lanes), np.float32)
    gates = np.empty((2, h3, lanes), np.float32)
    mixed = np.empty((2, h3, lanes), np.float32)
    states = np.empty((steps, 2, h, lanes), np.float32)
    for t in range(steps):
        np.take(net.table[0], bytes_[t], axis=1, out=gates[0], mode="clip")
        np.take(net.table[1], bytes_[steps - 1 - t], axis=1, out=gates[1], mode="clip")
        np.matmul(net.mix, state, out=mixed)
        switch = gates[:, :2 * h]
        switch += mixed[:, :2 * h]
        if trace is not None:
            inside = (switch > 0) & (switch < 1)
        np.clip(switch, 0, 1, out=switch)
        if trace is not None:
            recalled = mixed[:, 2 * h:].copy()
        new = mixed[:, 2 * h:]
        new *= gates[:, h:2 * h]
        new += gates[:, 2 * h:]
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((state.copy(), gates[:, :h].copy(), gates[:, h:2 * h].copy(), new.copy(), recalled, inside))
        state -= new
        state *= gates[:, :h]
        state += new
        states[t, 0] = state[0]
        states[steps - 1 - t, 1] = state[1]
    return states.reshape(steps, 2 * h, lanes)


def _position_probabilities(net: ByteGru, states: np.ndarray) -> np.ndarray:
    """Language distribution (T x K x B) at every byte position."""
    p = np.matmul(net.out, states)
    p += net.bias[:, None]
    p -= p.max(axis=1, keepdims=True)
    np.exp(p, out=p)
    p /= p.sum(axis=1, keepdims=True)
    return p


def _gradients(net: ByteGru, bytes_: np.ndarray, label: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over all positions and its gradients, by backpropagation through time."""
    steps, lanes = bytes_.shape
    h = net.mix.shape[2]
    trace: list = []
    states = _run(net, bytes_, trace)
    p = _position_probabilities(net, states)
    picked = p[:, label, np.arange(lanes)]
    loss = -float(np.log(picked + 1e-9).mean())
    p[:, label, np.arange(lanes)] -= 1
    p /= steps * lanes
    d_out = np.einsum("tkb,thb->kh", p, states, optimize=True)
    d_bias = p.sum(axis=(0, 2))
    d_states = np.matmul(net.out.T, p).reshape(steps, 2, h, lanes)
    d_table, d_mix = np.zeros_like(net.table), np.zeros_like(net.mix)
    d_state = np.zeros((2, h, lanes), np.float32)
    for t in range(steps - 1, -1, -1):
        before, update, reset, new, recalled, inside = trace[t]
        d_state[0] += d_states[t, 0]
        d_state[1] += d_states[steps - 1 - t, 1]
        d_new = d_state * (1 - update) * (1 - new * new)
        d_update = d_state * (before - new) * inside[:, :h]
        d_reset = d_new * recalled * inside[:, h:]
        d_in = np.concatenate([d_update, d_reset, d_new], axis=1)
        d_mixed = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        d_mix += np.matmul(d_mixed, before.transpose(0, 2, 1))
        for side, row in ((0, bytes_[t]), (1, bytes_[steps - 1 - t])):
            one_hot = np.zeros((lanes, 256), np.float32)
            one_hot[np.arange(lanes), row] = 1
            d_table[side] += d_in[side] @ one_hot
        d_state = d_state * update + np.matmul(net.mix.transpose(0, 2, 1), d_mixed)
    return loss, [d_table, d_mix, d_out.astype(np.float32), d_bias]


def fit_byte_gru(windows: list[bytes], labels: list[str], hidden: int = HIDDEN, steps: int = 240,
                 batch: int = 128, rate: float = 0.02, seed: int = 7) -> ByteGru:
    """Train on byte windows with Adam; batches draw every language equally often.

    Windows shorter than the longest one are padded with zero bytes.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    net = _start(languages, hidden, rng)
    if len(languages) < 2:
        return net
    length = max(len(w) for w in windows)
    data = np.zeros((len(windows), length), np.intp)
    for i, w in enumerate(windows):
        data[i, :len(w)] = np.frombuffer(w, np.uint8)
    where = {lang: np.array([i for i, x in enumerate(labels) if x == lang]) for lang in languages}
    weights = [net.table, net.mix, net.out, net.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        label = rng.integers(0, len(languages), batch)
        rows = np.array([rng.choice(where[languages[k]]) for k in label])
        _, grads = _gradients(net, data[rows].T, label)
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads))
        scale = min(1.0, 1.0 / (norm + 1e-9))
        slow = rate * min(1.0, 2.0 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(weights, grads, mean, square):
            g = g * scale
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= slow * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return net


def _document_means(net: ByteGru, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean position probabilities (documents x languages) over every byte of each text."""
    sizes = np.diff(bounds)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    start = bounds[:-1][owner] + (np.arange(len(owner)) - first[owner]) * WINDOW
    size = np.minimum(WINDOW, bounds[1:][owner] - start)
    total = np.zeros((len(sizes), len(net.languages)))
    if not net.languages:
        return total
    order = np.argsort(-size, kind="stable")
    step = np.arange(WINDOW)
    for at in range(0, len(order), LANES):
        lot = order[at:at + LANES]
        length = int(size[lot[0]])
        inside = step[:length, None] < size[lot]
        read = np.where(inside, data[np.minimum(start[lot] + step[:length, None], len(data) - 1)], 0)
        p = _position_probabilities(net, _run(net, read.astype(np.intp)))
        p *= inside[:, None, :]
        np.add.at(total, owner[lot], p.sum(axis=0).T)
    return total / np.maximum(sizes, 1)[:, None]


def predict_language(net: ByteGru, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` (its mean probability) for a text column.

    A text that is null or has no letter gets ``und`` and score 0.
    """
    @F.arrow_udf(RESULT)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*net.languages, UNDETERMINED], dtype=object)
        for texts in batches:
            data, bounds = utf8_view(texts)
            means = _document_means(net, data, bounds)
            best = means.argmax(axis=1) if means.shape[1] else np.zeros(len(texts), int)
            score = means.max(axis=1, initial=0.0)
            lettered = pa.compute.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            best = np.where(lettered, best, len(net.languages))
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(np.where(lettered, np.clip(score, 0, 1), 0.0))],
                ["lang_pred", "score"])
    return predict(text)


def fit_language_model(docs: DataFrame, docs_per_language: int = 600, windows_per_doc: int = 4,
                       window_bytes: int = 64, **settings) -> ByteGru:
    """Fit the network on ``docs`` (``doc_id``, ``text``, ``lang``), held-out documents excluded.

    The sample is bounded: about ``docs_per_language`` documents of each
    language, chosen by a hash of their id, and ``windows_per_doc`` windows
    spread over each whole text.
    """
    known = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull()
                       & F.coalesce(F.col("text"), F.lit("")).rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in
              docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull()).groupBy("lang").count().collect()}
    if not counts:
        return _start([], HIDDEN, np.random.default_rng(0))
    chosen = F.lit(False)
    for lang, n in sorted(counts.items()):
        chosen = chosen | ((F.col("lang") == lang) & hash_below(F.col("doc_id"), docs_per_language / n))
    cut = F.transform(F.sequence(F.lit(0), F.lit(windows_per_doc - 1)),
                      lambda i: F.substring(F.col("text"), F.floor(i * F.length("text") / windows_per_doc).cast("int") + 1,
                                            F.lit(window_bytes)))
    rows = (known.where(chosen).select("doc_id", "lang", F.explode(F.array_distinct(cut)).alias("window"))
            .where(F.length("window") > 0).collect())
    rows.sort(key=lambda r: (r["doc_id"], r["window"]))
    return fit_byte_gru([r["window"].encode()[:window_bytes] for r in rows], [r["lang"] for r in rows], **settings)


def identify_languages(docs: DataFrame, net: ByteGru) -> DataFrame:
    """``docs`` with a struct column ``language`` (``lang_pred``, ``score``) for every row."""
    return docs.withColumn("language", predict_language(net, F.col("text")))
