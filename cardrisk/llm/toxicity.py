"""Toxicity scores from subword bags: character n-gram vectors averaged into a linear softmax.

A word is the bag of its character n-grams, a passage the average of its words, and two
softmax weights turn that average into a probability. Vectors and weights are trained
jointly. Misspellings and unseen word forms share most n-grams with known ones, and so
their vectors. A text is as toxic as its worst passage, so one insult counts in a text of
any length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.samples import labelled_texts
from cardrisk.llm.words import FOLD

PER_LABEL = 3_000     # texts of each label that a model is fitted on
PASSAGE_WORDS = 2
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 8
GRAM_SIZES = (3, 4, 5, 6)


def word_grams(text: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of words, and for each character n-gram of each word its word and its hash bucket.

    N-grams are over UTF-8 bytes and may include the boundary before or after a word.
    """
    data = np.frombuffer(b" " + text.translate(FOLD) + b" ", np.uint8)
    blank = data == 32
    starts = blank[:-1] & ~blank[1:]
    word = np.cumsum(starts, dtype=np.int32) - 1        # of the byte after each position
    blanks = np.concatenate([[0], np.cumsum(blank, dtype=np.int32)])
    wide = data.astype(np.uint64)
    code = wide[:-1] * np.uint64(0x100000001B3) + wide[1:]
    words, found = [], []
    for n in range(3, max(GRAM_SIZES) + 1):
        if len(data) < n:
            break
        code = code[:len(data) - n + 1] * np.uint64(0x100000001B3) + wide[n - 1:]
        if n in GRAM_SIZES:
            count = len(code)
            inside = np.flatnonzero(blanks[n - 1:n - 1 + count] == blanks[1:1 + count])
            words.append(word[inside])
            found.append(((code[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
    if not words:
        return 0, np.zeros(0, np.int32), np.zeros(0, np.int32)
    return int(starts.sum()), np.concatenate(words), np.concatenate(found)


@dataclass(frozen=True)
class ToxicityModel:
    """``pull`` is each n-gram vector's part of the logit, ``bias`` the softmax's offset."""
    pull: np.ndarray
    bias: float

    def logit(self, text: bytes) -> float:
        """The highest passage logit of a text."""
        count, word, bucket = word_grams(text)
        if not count:
            return self.bias
        scores = np.bincount(word, self.pull[bucket], count) / np.maximum(1, np.bincount(word, minlength=count))
        return self.bias + top_passage(scores)[1]


def top_passage(scores: np.ndarray) -> tuple[int, float]:
    """Start and mean of the best run of ``PASSAGE_WORDS`` words (all words of a shorter text)."""
    width = min(PASSAGE_WORDS, len(scores))
    sums = np.convolve(scores, np.ones(width), "valid")
    best = int(sums.argmax())
    return best, float(sums[best]) / width


class _Trainer:
    """Joint gradient steps on n-gram vectors and softmax weights, over bags of words."""

    def __init__(self, words: list[bytes], seed: int):
        rng = np.random.default_rng(seed)
        count, word, bucket = word_grams(b" ".join(words))
        order = np.argsort(word, kind="stable")
        self.flat = bucket[order]
        self.sizes = np.bincount(word, minlength=count)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)[:-1]])
        self.vectors = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.weights = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
        self.offsets = np.zeros(2)
        self.seen = np.full(BUCKETS, 1e-12)

    def word_scores(self) -> np.ndarray:
        pull = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
        return np.add.reduceat(pull[self.flat], self.starts) / self.sizes

    def step(self, bags: np.ndarray, labels: np.ndarray, weights: np.ndarray, rate: float) -> None:
        """One step on ``bags`` (word numbers, one row per passage) with soft ``labels``."""
        words = bags.ravel()
        sizes = self.sizes[words]
        at = np.repeat(self.starts[words] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        ids = self.flat[at]
        firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        means = np.add.reduceat(self.vectors[ids], firsts, axis=0) / sizes[:, None]
        hidden = means.reshape(*bags.shape, DIMENSIONS).mean(axis=1)
        logits = hidden @ self.weights + self.offsets
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        wrong = odds / odds.sum(axis=1, keepdims=True) - np.stack([1 - labels, labels], axis=1)
        wrong *= (weights / weights.sum())[:, None]
        back = np.repeat(np.repeat(wrong @ self.weights.T / bags.shape[1], bags.shape[1], axis=0) / sizes[:, None], sizes, axis=0)
        slope = np.stack([np.bincount(ids, back[:, d], BUCKETS) for d in range(DIMENSIONS)], axis=1)
        self.seen += np.square(slope).mean(axis=1)
        self.weights -= (rate * hidden.T @ wrong).astype(np.float32)
        self.offsets -= rate * wrong.sum(axis=0)
        self.vectors -= (rate * slope / np.sqrt(self.seen)[:, None]).astype(np.float32)


def fit_toxicity(sample: pd.DataFrame, rounds: int = 40, seed: int = 5) -> ToxicityModel:
    """Train on ``text, label`` rows; with fewer than two labels, every score is that label's share.

    First every word learns from the labels of the texts that hold it. Then each round picks
    the worst passage of every text and trains on those, so that harmless words of toxic
    texts stop counting and the worst passages of clean texts are pushed down.
    """
    labels = sample["label"].to_numpy()
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 4.0 if len(labels) and labels[0] else -4.0)
    numbers: dict[bytes, int] = {}
    texts = [np.array([numbers.setdefault(w, len(numbers)) for w in bytes(text).translate(FOLD).split()], np.int64)
             for text in sample["text"]]
    filled = np.array([len(text) > 0 for text in texts])
    texts, labels = [text for text in texts if len(text)], labels[filled]
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -4.0)
    trainer = _Trainer(list(numbers), seed)
    rng = np.random.default_rng(seed)
    holds = np.zeros((len(numbers), 2))
    for text, label in zip(texts, labels):
        holds[np.unique(text), label] += 1
    holds /= np.bincount(labels, minlength=2)
    share = holds[:, 1] / holds.sum(axis=1)
    for _ in range(5):
        for part in np.array_split(rng.permutation(len(numbers)), max(10, len(numbers) // 20_000)):
            trainer.step(part[:, None], share[part], holds[part].sum(axis=1), 0.05)
    even = np.ones(len(texts))
    for _ in range(rounds):
        scores = trainer.word_scores()
        bags = np.zeros((len(texts), PASSAGE_WORDS), np.int64)
        for i, text in enumerate(texts):
            start, _ = top_passage(scores[text])
            bags[i] = np.resize(text[start:start + PASSAGE_WORDS], PASSAGE_WORDS)
        for part in np.array_split(rng.permutation(len(texts)), max(5, len(texts) // 500)):
            trainer.step(bags[part], labels[part].astype(float), even[part], 0.2)
    pull = trainer.vectors @ (trainer.weights[:, 1] - trainer.weights[:, 0])
    return ToxicityModel(pull.astype(np.float32), float(trainer.offsets[1] - trainer.offsets[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) for each row's whole ``text``; null and empty texts get the score of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        logits = np.array([shared.value.logit(text or b"") for text in texts], np.float64)
        return pd.Series(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

    return docs.withColumn("score", score(F.col("text").cast("binary")))


def toxic_documents(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL, threshold: float = 0.3) -> DataFrame:
    """Fit on the labelled rows outside the held-out quarter and score every text.

    Held out are ids whose crc32, as text, leaves 2 when divided by 4. Returns one row per
    input row: ``doc_id, held_out, score, predicted``. Rows without an id are not held out.
    Only the text enters a score.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_toxicity(labelled_texts(docs, labels.where(~held_out), F.col("toxic"), per_label, classes=2))
    return (score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
