"""Toxicity of texts from averaged subword embeddings."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.llm.frames import add_columns, is_held_out, read_table, sample_groups
from deckhand.llm.words import Vocabulary, prefix_sums, ranges, runs, span_hashes, vocabulary

# Character n-grams of these lengths, and the whole word, share so many embeddings.
LENGTHS = (3, 4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 4
THRESHOLD = 0.3
# The model learns from so many labelled texts at most, and from texts with so many
# characters in their distinct words.
LEARN_ROWS = {0: 2000, 1: 1000}
LEARN_CHARS = 10_000_000
STEPS = 60
RATE = 0.1
DECAY = 1.0
LEAST_TEXTS = 2


class Model(NamedTuple):
    """``weights`` are the log-odds of each bucket; a word has the mean of its buckets.

    A text whose worst word is at ``cut`` has the score ``THRESHOLD``.
    """

    weights: np.ndarray
    cut: float


def subwords(words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each distinct word, one word after the other, and their number."""
    sums = prefix_sums(words.codes)
    whole = span_hashes(sums, words.begin, words.begin + words.size)
    counts = np.column_stack([np.ones_like(words.size), *(np.maximum(words.size - n + 1, 0) for n in LENGTHS)])
    total = counts.sum(axis=1)
    first = np.cumsum(total) - total
    out = np.empty(total.sum(), np.int64)
    out[first] = whole % BUCKETS
    at = first + 1
    for i, n in enumerate(LENGTHS, 1):
        start = ranges(words.begin, counts[:, i])
        out[ranges(at, counts[:, i])] = span_hashes(sums, start, start + n) % BUCKETS
        at = at + counts[:, i]
    return out, total


def mean_by(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean of consecutive groups of rows; no group is empty."""
    return np.add.reduceat(values, np.cumsum(counts) - counts, axis=0) / counts.reshape(-1, *[1] * (values.ndim - 1))


def fit_weights(words: Vocabulary, label: np.ndarray) -> np.ndarray:
    """Train embeddings and a softmax over the two classes together; the weight of each bucket.

    An example is a word that several texts hold, once for each of them, with the text's
    label.  The decay of embeddings keeps words that stand in few texts, toxic ones
    perhaps by chance, near 0, unless others share their n-grams.
    """
    rng = np.random.default_rng(0)
    holds = np.unique(words.which.astype(np.int64) << 32 | words.row)
    word, toxic_text = holds >> 32, label[holds & 0xFFFFFFFF]
    texts, toxic = np.bincount(word, minlength=len(words.size)), np.bincount(word, toxic_text, len(words.size))
    used = np.flatnonzero(texts >= LEAST_TEXTS)
    if not len(used):
        return np.zeros(BUCKETS)
    target = (toxic / np.maximum(texts, 1))[used]
    weight = texts[used]
    buckets, parts = subwords(words._replace(begin=words.begin[used], size=words.size[used]))
    part_word, share = np.repeat(np.arange(len(parts)), parts), 1 / np.repeat(parts, parts)
    values = [np.zeros((BUCKETS, DIMENSIONS)), rng.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)]
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in values]
    for step in range(1, STEPS + 1):  # Adam
        embedding, softmax, shift = values
        means = mean_by(embedding[buckets], parts)
        scores = means @ softmax + shift
        error = weight * (1 / (1 + np.exp(np.clip(scores[:, 0] - scores[:, 1], -30, 30))) - target)
        by_class = np.column_stack([-error, error])
        by_word = by_class @ softmax.T
        slopes = [np.column_stack([np.bincount(buckets, g[part_word] * share, BUCKETS) for g in by_word.T])
                  + DECAY * embedding, means.T @ by_class, by_class.sum(axis=0)]
        for value, slope, (mean, square) in zip(values, slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-3)
    embedding, softmax, shift = values
    return embedding @ (softmax[:, 1] - softmax[:, 0]) + shift[1] - shift[0]


def worst_word(weights: np.ndarray, texts: list[str]) -> np.ndarray:
    """Log-odds of the worst word of each text; minus infinity without a word."""
    out = np.full(len(texts), -np.inf)
    for first, part in runs(texts):
        words = vocabulary(part, str.isalpha)
        if len(words.row):
            buckets, parts = subwords(words)
            present, begin = np.unique(words.row, return_index=True)
            out[first + present] = np.maximum.reduceat(mean_by(weights[buckets], parts)[words.which], begin)
    return out


def best_cut(worst: np.ndarray, label: np.ndarray, clean_weight: float) -> float:
    """The log-odds above which texts are best called toxic, by F1; the middle of a gap."""
    order = np.argsort(-worst)
    worst, label = worst[order], label[order]
    hits, wrong = np.cumsum(label), np.cumsum(1 - label) * clean_weight
    f1 = np.where(worst > np.append(worst[1:], -np.inf), 2 * hits / (hits + wrong + label.sum()), -1)
    best = int(f1.argmax())
    return float(worst[best] + worst[min(best + 1, len(worst) - 1)]) / 2


def learn(texts: list[str], label: np.ndarray, clean_weight: float = 1.0) -> Model:
    """A model from labelled texts; each clean one stands for ``clean_weight`` texts."""
    if not label.any() or label.all():
        return Model(np.zeros(BUCKETS), -np.inf if label.any() else np.inf)
    weights = fit_weights(vocabulary(texts, str.isalpha), label)
    worst = worst_word(weights, texts)
    known = np.isfinite(worst)
    return Model(weights, best_cut(worst[known], label[known], clean_weight))


def fit_toxicity(labelled: DataFrame) -> Model | None:
    """Learn from ``text`` and ``toxic`` (0 or 1) of a bounded sample; None if nothing is labelled.

    Null texts and labels are left out.  Only the distinct words of a text matter, so only
    these go to the driver, for long texts too.
    """
    usable = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where(
        F.col("toxic").isin(0, 1) & F.col("text").isNotNull())
    counts = dict(usable.groupBy("toxic").count().collect())
    if not counts:
        return None
    words = F.array_join(F.array_distinct(F.regexp_extract_all("text", F.lit(r"(\p{L}+)"))), " ")
    sample = sample_groups(usable, "toxic", "text", LEARN_ROWS).select("toxic", words.alias("text"))
    # The sample is a few thousand rows; one text of each label stays, however long.
    before = Window.partitionBy("toxic").orderBy(F.xxhash64("text"), "text").rowsBetween(Window.unboundedPreceding, -1)
    rows = (sample.withColumn("before", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0)))
            .where(F.col("before") < LEARN_CHARS / 2).select("toxic", "text").toArrow().sort_by([("text", "ascending")]))
    label = rows.column("toxic").to_numpy()
    return learn(rows.column("text").to_pylist(), label, counts.get(0, 0) / max((label == 0).sum(), 1))


def score_toxicity(docs: DataFrame, model: Model | None, text_col: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of ``THRESHOLD``).

    Columns of these names are replaced.  Texts without a word, null and empty ones too,
    have score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[str | None]) -> tuple[list, ...]:
        model = shared.value
        if not model:
            return [0.0] * len(texts), [0] * len(texts)
        worst = worst_word(model.weights, [text or "" for text in texts])
        known = np.isfinite(worst)
        odds = np.exp(np.clip(np.where(known, worst, -np.inf) - model.cut, -30, 30)) * THRESHOLD / (1 - THRESHOLD)
        chance = np.where(known, odds / (1 + odds), 0.0)
        return chance, (chance >= THRESHOLD).astype(int)

    return add_columns(docs, text_col, "score double, predicted int", score, keep)


def run_document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").where(~is_held_out("doc_id"))
    found = score_toxicity(docs, fit_toxicity(docs.join(labels, "doc_id")), keep=["doc_id"])
    return found.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted")
