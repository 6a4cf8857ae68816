"""Language of a text by character models with interpolated Kneser-Ney smoothing."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.llm.frames import add_columns, excerpts, is_held_out, read_table, sample_groups
from deckhand.llm.words import Vocabulary, prefix_sums, ranges, runs, span_hashes, vocabulary

UNKNOWN = "und"
ORDER = 4
DISCOUNT = 0.75
# Probability of any character where nothing else is known.
UNIFORM = 1 / 5000
# The models learn from so many texts of each language and of all together at most.  Of
# longer texts than this, they see parts from beginning to end.
LEARN_ROWS = 1000
LEARN_TOTAL = 20_000
LEARN_CHARS = 8000


class Grams(NamedTuple):
    """N-grams of one order that end at each predicted character of a vocabulary.

    ``word`` is the distinct word and ``opens`` tells whether the n-gram begins with the
    space before it.  ``gram``, ``context`` (without the last character) and ``shorter``
    (without the first) are hashes.
    """

    at: np.ndarray
    word: np.ndarray
    opens: np.ndarray
    gram: np.ndarray
    context: np.ndarray
    shorter: np.ndarray


def predicted(words: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, history length and word of each character after a word's opening space."""
    size = words.size - 1
    return (ranges(words.begin + 1, size), ranges(np.ones_like(size), size), np.repeat(np.arange(len(size)), size))


def grams(words: Vocabulary, sums: np.ndarray, order: int) -> Grams:
    at, history, word = predicted(words)
    there = np.flatnonzero(history >= order - 1)
    end, word, opens = at[there] + 1, word[there], history[there] == order - 1
    return Grams(there, word, opens, span_hashes(sums, end - order, end), span_hashes(sums, end - order, end - 1),
                 span_hashes(sums, end - order + 1, end))


class Model(NamedTuple):
    """For each order, sorted hashes of n-grams and contexts with a column per language.

    ``logs`` are the interpolated log-probabilities, ``backoffs`` the logs of what a
    context leaves to the next shorter one.  ``usual`` and ``limit`` calibrate rejection.
    """

    languages: list[str]
    grams: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    usual: np.ndarray
    limit: np.ndarray


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys``, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def learn(texts: dict[str, list[str]]) -> Model:
    """Models of the given languages; needs one language at least."""
    names = sorted(texts)
    found: list[list[tuple[np.ndarray, ...]]] = []  # by language and order: gram, context, shorter, count
    for name in names:
        words = vocabulary(texts[name], str.isalpha)
        often = np.bincount(words.which, minlength=len(words.size))
        sums = prefix_sums(words.codes)
        orders: list[tuple[np.ndarray, ...]] = []
        for order in range(ORDER, 0, -1):
            g = grams(words, sums, order)
            gram, first, which = np.unique(g.gram, return_index=True, return_inverse=True)
            count = np.bincount(which, weights=often[g.word], minlength=len(gram))
            if orders:
                # How many characters stand before an n-gram tells more than how often it occurs.
                longer, before = np.unique(orders[0][2], return_counts=True)
                at, there = look_up(longer, gram)
                count = np.where(there & ~g.opens[first], before[at] if len(longer) else 0, count)
            orders.insert(0, (gram, g.context[first], g.shorter[first], count))
        found.append(orders)

    model = Model(names, [], [], [], [], np.zeros(len(names)), np.full(len(names), np.inf))
    for order in range(ORDER):
        own = [orders[order] for orders in found]
        keys, first = np.unique(np.concatenate([o[0] for o in own]), return_index=True)
        context, shorter = (np.concatenate([o[i] for o in own])[first] for i in (1, 2))
        contexts = np.unique(context)
        chance, left = np.zeros((len(keys), len(names))), np.ones((len(contexts), len(names)))
        for i, (gram, its_context, _, count) in enumerate(own):
            at = np.searchsorted(contexts, its_context)
            total, kinds = np.bincount(at, count, len(contexts)), np.bincount(at, minlength=len(contexts))
            left[:, i] = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
            chance[np.searchsorted(keys, gram), i] = (count - DISCOUNT) / total[at]
        below = np.exp(model.logs[-1][np.searchsorted(model.grams[-1], shorter)]) if order else UNIFORM
        chance += left[np.searchsorted(contexts, context)] * below
        for store, values in zip(model[1:5], (keys, np.log(chance), contexts, np.log(left)), strict=True):
            store.append(values)
    return model


def entropies(model: Model, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cross-entropy of each text per character: under each language, and with the best one for each word.

    The last array has the number of characters.
    """
    total, counts = np.zeros((len(texts), len(model.languages) + 1)), np.zeros(len(texts))
    for first, part in runs(texts):
        words = vocabulary(part, str.isalpha)
        if not len(words.size):
            continue
        sums = prefix_sums(words.codes)
        at, history, word = predicted(words)
        logs, open_ = np.zeros((len(at), len(model.languages))), np.arange(len(at))
        for order in range(ORDER, 0, -1):
            fits = history[open_] >= order - 1
            tried, end = open_[fits], at[open_[fits]] + 1
            place, there = look_up(model.grams[order - 1], span_hashes(sums, end - order, end))
            logs[tried[there]] += model.logs[order - 1][place[there]]
            missed, end = tried[~there], end[~there]
            place, there = look_up(model.contexts[order - 1], span_hashes(sums, end - order, end - 1))
            logs[missed[there]] += model.backoffs[order - 1][place[there]]
            open_ = np.concatenate([open_[~fits], missed])
        logs[open_] += np.log(UNIFORM)
        of_word = np.add.reduceat(logs, np.cumsum(words.size - 1) - (words.size - 1))
        of_word = np.column_stack([of_word, of_word.max(axis=1)])
        for i in range(of_word.shape[1]):
            total[first:first + len(part), i] = np.bincount(words.row, of_word[words.which, i], len(part))
        counts[first:first + len(part)] = np.bincount(words.row, words.size[words.which] - 1, len(part))
    entropy = -total / np.maximum(counts, 1)[:, None]
    return entropy[:, :-1], entropy[:, -1], counts


def excess(model: Model, language: np.ndarray | int, closest: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How far the entropy of texts is above the usual of their language.

    Each word counts by its best language, so that a quotation in another one does no
    harm.  Entropies of short texts vary more, so the excess grows with the root of the
    length.
    """
    return (closest - model.usual[language]) * np.sqrt(np.minimum(counts, 1000))


def calibrate(model: Model, texts: dict[str, list[str]]) -> Model:
    """Set the limit of rejection far beyond the strangest of some texts in known languages."""
    for i, name in enumerate(model.languages):
        _, closest, counts = entropies(model, texts.get(name, []))
        if (counts > 0).any():
            model.usual[i] = np.median(closest[counts > 0])
            model.limit[i] = 3 * excess(model, i, closest, counts)[counts > 0].max() + 10
    return model


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model | None:
    """Learn the languages of a table from about ``LEARN_ROWS`` texts each; None if there are none.

    With very many languages, each has fewer texts, ``LEARN_TOTAL`` in all.  Null texts and languages are left out.  An eighth of the sample calibrates rejection.
    """
    usable = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("text").rlike(r"\p{L}"))
    learned: dict[str, list[str]] = {}
    tested: dict[str, list[str]] = {}
    sample = sample_groups(usable, "lang", "text", LEARN_ROWS, LEARN_TOTAL)
    rows = sample.select("lang", excerpts(F.col("text"), LEARN_CHARS).alias("text")).toArrow().sort_by(
        [("lang", "ascending"), ("text", "ascending")]).to_pylist()
    for i, row in enumerate(rows):
        (learned if i % 8 or row["lang"] not in learned else tested).setdefault(row["lang"], []).append(row["text"])
    return calibrate(learn(learned), tested) if learned else None


def identify_languages(docs: DataFrame, model: Model | None, text_col: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected``; columns of these names are replaced.

    The language is the one whose model gives the text the lowest entropy per character.
    A text is rejected if it has no letter (null and empty ones too; language ``und``,
    score 0) or is stranger than texts of any language should be.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(texts: list[str | None]) -> tuple[list, ...]:
        model = shared.value
        if not model or not texts:
            return [UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)
        entropy, closest, counts = entropies(model, [text or "" for text in texts])
        best = entropy.argmin(axis=1)
        odds = np.exp((entropy.min(axis=1)[:, None] - entropy) * np.minimum(counts, 50)[:, None])
        known = counts > 0
        return ([model.languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)],
                np.where(known, 1 / odds.sum(axis=1), 0.0), ~known | (excess(model, best, closest, counts) > model.limit[best]))

    return add_columns(docs, text_col, "lang_pred string, score double, rejected boolean", identify, keep)


def run_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(~is_held_out("doc_id")))
    found = identify_languages(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected")
