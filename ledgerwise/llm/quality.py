"""Quality classifier learnt from trusted positives and unlabelled text.

No text is labelled as bad.  A small network minimises the non-negative unbiased risk: the
loss on trusted texts, plus the loss of calling unlabelled texts good less the share of it that
good ones cause, which must not fall below zero.  That share needs the class prior, the part of
the unlabelled texts that is good.  It is estimated from a first classifier that only tells
trusted from unlabelled texts.

The network sees the form of a text, in counts over all of it: kinds of characters, word
lengths, and repetition of words, neighbours and lines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Bytes whose share of a text is a feature each: punctuation and marks that junk is full of.
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[]_{|}~"
_LOWER, _UPPER, _DIGITS = slice(97, 123), slice(65, 91), slice(48, 58)


def text_features(text: str | None) -> np.ndarray:
    """The form of a whole text as numbers; null and empty texts give zeros."""
    raw = (text or "").encode("utf-8", "replace")
    features = np.zeros(15 + len(MARKS), np.float32)
    words = raw.lower().split()
    if not words:
        return features
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    letters = counts[_LOWER].sum() + counts[_UPPER].sum() + 1
    lines = [x for x in raw.split(b"\n") if x.strip()]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    n, same = len(words), sum(map(eq, words, words[1:]))
    features[:15] = (
        np.log1p(n) / 10,
        counts[_UPPER].sum() / letters,
        counts[_DIGITS].sum() / len(raw),
        counts[128:].sum() / len(raw),
        lengths.mean() / 10,
        lengths.std() / 10,
        (lengths <= 3).mean(),
        (lengths >= 15).mean(),
        len(set(words)) / n,
        len(set(words)) / n**0.8,
        same / n,
        np.sqrt(same / n),
        len(set(lines)) / len(lines),
        len(lines) / n,
        np.log1p(n / len(lines)) / 5,
    )
    features[15:] = np.sqrt(counts[np.frombuffer(MARKS, np.uint8)] / n)
    return features


@dataclass
class Network:
    """Standardised inputs, one hidden layer, one output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def logits(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.weights
        return np.tanh(((x - self.mean) / self.scale).clip(-8, 8) @ w + b) @ v + c[0]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def fit_network(trusted: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 3000, hidden: int = 24, seed: int = 7) -> Network:
    """Minimise the non-negative risk at class prior ``prior``; without one, tell trusted from unlabelled rows."""
    rng, both = np.random.default_rng(seed), np.concatenate([trusted, unlabelled])
    net = Network(both.mean(axis=0), both.std(axis=0) + 1e-3, [])
    net.weights = [rng.normal(0, 0.3, (both.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.3, hidden), np.zeros(1)]
    first, second = [np.zeros_like(x) for x in net.weights], [np.zeros_like(x) for x in net.weights]
    p_all, u_all = (((x - net.mean) / net.scale).clip(-8, 8) for x in (trusted, unlabelled))
    for step in range(1, steps + 1):
        p = p_all[rng.integers(0, len(p_all), min(256, len(p_all)))]
        u = u_all[rng.integers(0, len(u_all), min(512, len(u_all)))]
        x, n = np.concatenate([p, u]), len(p)
        w, b, v, c = net.weights
        h = np.tanh(x @ w + b)
        good = _sigmoid(h @ v + c[0])
        if prior is None:
            slope = np.concatenate([(good[:n] - 1) / n, good[n:] / len(u)])
        else:
            # Logistic losses: -log(good) for "good", -log(1 - good) for "bad".
            as_bad = -np.log1p(-good.clip(0, 1 - 1e-9))
            bad_risk = as_bad[n:].mean() - prior * as_bad[:n].mean()
            towards_bad = np.concatenate([-prior * good[:n] / n, good[n:] / len(u)])
            if bad_risk < 0:  # it has begun to fit noise: step back
                slope = -towards_bad
            else:
                slope = towards_bad
                slope[:n] += prior * (good[:n] - 1) / n
        back = slope[:, None] * v * (1 - h * h)
        slopes = [x.T @ back, back.sum(axis=0), h.T @ slope, slope.sum(keepdims=True)]
        for k, g in enumerate(slopes):
            g = g + 1e-4 * net.weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            net.weights[k] = net.weights[k] - 0.01 * (1 - step / (steps + 1)) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return net


def class_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Part of the unlabelled scores that is good: least share of them over a cut per share of trusted ones.

    Over a high cut nearly all texts are good, so the shares' ratio is the prior there; a
    margin for small samples decides how high the cut may go.
    """
    cuts = np.quantile(trusted, np.linspace(0, 0.9, 91))
    p = np.array([(trusted >= c).mean() for c in cuts])
    u = np.array([(unlabelled >= c).mean() for c in cuts])
    margin = np.sqrt(np.log(40) / 2 / len(trusted)) + np.sqrt(np.log(40) / 2 / len(unlabelled))
    best = np.argmin((u + margin) / p)
    return float(np.clip(u[best] / p[best], 0.05, 0.98))


def fit_quality_model(sample: DataFrame) -> Network | None:
    """Learn from ``sample`` (text, trusted boolean), whose size the caller has bounded.

    Rows that are not trusted count as unlabelled.  None without rows of both kinds.
    """
    features = sample.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")).mapInArrow(_featured, "trusted boolean, features binary")
    rows = features.toArrow()
    trusted = rows["trusted"].to_numpy()
    x = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(len(trusted), -1 if len(trusted) else 1).astype(float)
    if trusted.all() or not trusted.any():
        return None
    order = np.lexsort(x.T)  # the result must not depend on the order in which tasks end
    x, trusted = x[order], trusted[order]
    p, u = x[trusted], x[~trusted]
    teller = fit_network(p[::2], u[::2], None, steps=1000)
    prior = class_prior(teller.logits(p[1::2] if len(p) > 1 else p), teller.logits(u[1::2] if len(u) > 1 else u))
    return calibrated(fit_network(p, u, prior), p, u)


def calibrated(net: Network, trusted: np.ndarray, unlabelled: np.ndarray) -> Network:
    """``net`` with its output moved so that good and bad texts lie on either side of one half.

    The risk fixes the order of texts, but on small samples not where the output crosses zero.
    Good texts end at the lowest hundredth of the trusted ones; what lies below is bad.
    """
    low, scores = np.quantile(net.logits(trusted), 0.01), net.logits(unlabelled)
    bad = scores[scores < low]
    if len(bad) <= 3 + 0.02 * len(scores):  # no more than good texts alone would leave there
        return net
    middle = (low + np.median(bad)) / 2
    w, b, v, c = net.weights
    net.weights = [w, b, v * 3 / (low - middle), (c - middle) * 3 / (low - middle)]
    return net


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_features(text.as_py()).tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("trusted"), pa.array(rows, pa.binary())], ["trusted", "features"])


def quality_scores(docs: DataFrame, model: Network | None, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and ``score`` for every row of ``docs``: how likely its text is good, 0 to 1.

    Null, empty and very long texts are scored like any other, and repeated rows alike.  Columns that
    aren't kept are ignored, as is one named ``score``.  Without a model every score is 0.5.
    """
    keep = [c for c in keep if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None or not batch.num_rows:
                scores = np.full(batch.num_rows, 0.5)
            else:
                scores = _sigmoid(model.logits(np.stack([text_features(text.as_py()) for text in batch.column("_text")])))
            yield pa.RecordBatch.from_arrays([*batch.select(keep).columns, pa.array(scores, pa.float64())], [*keep, "score"])

    texts = docs.select(*keep, F.col("text").cast("string").alias("_text"))
    return texts.mapInArrow(score, StructType([*texts.schema[:-1], StructField("score", DoubleType())]))
