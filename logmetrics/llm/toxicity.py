"""Toxicity scores from subword embeddings.

A word is the average of the vectors of its character n-grams, a window of words the
average of its words, and a linear softmax on it tells toxic from clean. Vectors and
softmax are trained jointly, in numpy, on a bounded sample of labelled documents. A
misspelt or inflected word that training never saw still shares most n-grams with the one
it comes from.

A few insults make a long document toxic, so a document scores as its worst window.
Labels say which documents are toxic but not where, so training first takes every window
of a toxic document for toxic, then goes on with the worst window of each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmetrics.llm.common import free_name

#: Training uses at most so many documents of each class, of at most so many characters.
SAMPLE_DOCS, SAMPLE_CHARS = 1000, 20_000
THRESHOLD = 0.7
WINDOW = 12
BUCKETS, DIMENSIONS, NGRAMS = 1 << 17, 6, (3, 4, 5)
CACHED_WORDS = 250_000
TEXTS_AT_ONCE = 500
WORDS = re.compile(r"\w+")


def subwords(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams of ``<word>`` for each word, and the word of each."""
    lengths = np.array([len(w) + 2 for w in words])
    chars = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), "<u4").astype(np.uint64)
    word = np.repeat(np.arange(len(words)), lengths)
    ids, owners, h = [], [], np.zeros(len(chars), np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        if len(chars) < n:
            break
        h = h[: len(chars) - n + 1] * np.uint64(0x100000001B3) + chars[n - 1 :] + np.uint64(1)
        if n in NGRAMS:
            within = word[: len(h)] == word[n - 1 :]
            mixed = h[within] * np.uint64(0x9E3779B97F4A7C15)
            ids.append((mixed >> np.uint64(47)).astype(np.int64) % BUCKETS)
            owners.append(word[: len(h)][within])
    return np.concatenate(ids or [np.array([], np.int64)]), np.concatenate(owners or [np.array([], np.int64)])


@dataclass
class ToxicityModel:
    """``ngram_logits``: what each n-gram bucket adds to the toxic logit, its vector times
    the softmax weights; ``slope`` and ``offset`` turn a worst window into a probability."""

    ngram_logits: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def word_logits(self, words: Sequence[str]) -> np.ndarray:
        ids, owner = subwords(words)
        return np.bincount(owner, self.ngram_logits[ids], len(words)) / np.maximum(np.bincount(owner, minlength=len(words)), 1)

    def worst_window(self, logits: np.ndarray) -> float:
        """Highest mean of ``WINDOW`` neighbouring words (all, if fewer; none: 0)."""
        if not len(logits):
            return 0.0
        sums = np.r_[0.0, np.cumsum(logits)]
        n = min(WINDOW, len(logits))
        return float((sums[n:] - sums[:-n]).max() / n)

    def score(self, worst: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -50, 50))))


def train(texts: Sequence[str], toxic: Sequence[int], steps: int = 25) -> ToxicityModel:
    """Fit a model on labelled texts. With one class only, every score is that class's."""
    labels = np.asarray(toxic, float)
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel(np.zeros(BUCKETS), 0.0, 20.0 if len(labels) and labels[0] else -20.0)
    docs = [WORDS.findall(t.lower()) for t in texts]
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*docs)))}
    words = np.array([vocabulary[w] for d in docs for w in d])
    doc_windows = np.array([-(-len(d) // WINDOW) for d in docs])
    doc = np.repeat(np.arange(len(docs)), doc_windows)
    within = np.concatenate([np.arange(len(d)) // WINDOW for d in docs])
    window = within + np.repeat(np.cumsum(doc_windows) - doc_windows, [len(d) for d in docs])
    ids, owner = subwords(list(vocabulary))
    word_size, window_size = np.bincount(owner, minlength=len(vocabulary)), np.bincount(window)

    rng = np.random.default_rng(0)
    vectors, weights, bias = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), rng.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)
    spread = lambda at, values, n: np.stack([np.bincount(at, v, n) for v in values.T], axis=1)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, weights, bias)]
    target, step = labels[doc], 0
    use = np.ones(len(doc))
    for _ in range(3):
        share = np.where(target == 1, use / (use * target).sum(), use / (use * (1 - target)).sum()) / 2
        for _ in range(steps):
            step += 1
            word_vectors = spread(owner, vectors[ids], len(vocabulary)) / word_size[:, None]
            bags = spread(window, word_vectors[words], len(doc)) / window_size[:, None]
            logits = bags @ weights + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - np.stack([1 - target, target], axis=1)) * share[:, None]
            to_words = spread(words, ((error @ weights.T) / window_size[:, None])[window], len(vocabulary)) / word_size[:, None]
            slopes = spread(ids, to_words[owner], BUCKETS) + 3e-6 * vectors, bags.T @ error, error.sum(axis=0)
            for p, g, (m, v) in zip((vectors, weights, bias), slopes, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.02 * (g * g - v)
                p -= 0.3 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.98**step)) + 1e-6)
        margin = logits[:, 1] - logits[:, 0]
        order = np.lexsort((-margin, doc))
        worst = order[np.r_[True, np.diff(doc[order]) > 0]]
        use = 1 - target
        use[worst] = 1.0
    model = ToxicityModel(vectors @ (weights[:, 1] - weights[:, 0]) + (bias[1] - bias[0]))
    known = model.word_logits(list(vocabulary))
    at = np.cumsum([0, *(len(d) for d in docs)])
    tops = np.array([model.worst_window(known[words[a:b]]) for a, b in zip(at, at[1:], strict=False)])
    model.slope, model.offset = _calibrate(tops, labels)
    return model


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from x to y, by Newton steps."""
    scale = x.std() or 1.0
    data, fit = np.stack([(x - x.mean()) / scale, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(data @ fit, -30, 30)))
        curve = data.T @ (data * (p * (1 - p))[:, None]) + 0.5 * np.eye(2)
        fit += np.linalg.solve(curve, data.T @ (y - p) - 0.5 * fit)
    return float(fit[0] / scale), float(fit[1] - fit[0] * x.mean() / scale)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_DOCS) -> tuple[list[str], list[int]]:
    """Texts and labels of up to ``per_class`` labelled documents of each class, picked by
    a hash of their ids. Null labels are left out, and so are picked documents that are
    missing, empty or longer than ``SAMPLE_CHARS``. Only the picked ids, at most twice
    ``per_class``, are sent to the tasks that read the texts."""
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    clean, toxic = (known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1))
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, SAMPLE_CHARS))
    rows = texts.join(F.broadcast(clean.union(toxic)), "doc_id").limit(2 * per_class).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return [r["text"] for r in rows], [r["toxic"] for r in rows]


def toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs`` with a column ``column`` from 0 to 1, the probability that the whole text is
    toxic; it replaces one of that name. Null and empty texts score as a window of no
    particular words, and an empty table gives an empty result."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            out: list[float] = []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                split = [WORDS.findall((t or "").lower()) for t in texts.iloc[at : at + TEXTS_AT_ONCE]]
                new = set().union(*split).difference(known)
                if len(known) + len(new) > CACHED_WORDS:
                    known.clear()
                    new = set().union(*split)
                fresh = list(new)
                known.update(zip(fresh, model.word_logits(fresh).tolist(), strict=True))
                out += [model.score(model.worst_window(np.fromiter(map(known.__getitem__, w), float, len(w)))) for w in split]
            yield pd.Series(out, dtype=float)

    return docs.withColumn(column, score("text"))


def keep_clean(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns unchanged, by a
    model trained on the labelled ones among them."""
    model = train(*labelled_sample(docs, labels))
    column = free_name(docs, "_toxicity")
    return toxicity(docs, model, column).where(F.col(column) < threshold).select(*docs.columns)
