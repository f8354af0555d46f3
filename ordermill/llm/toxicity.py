"""Toxicity by a gapped subsequence string kernel, Nyström landmarks and a support vector machine.

Two words are similar by the three-letter subsequences that they share within five letters, where
wider ones count less.  Missing, inserted or changed letters and new endings therefore leave an
insult similar to itself.  Landmarks are words of the training texts that are typical of toxic ones.  A text is described by its most similar word for each landmark,
mapped by the inverse root of the landmarks' own kernel; a linear support vector machine separates
these, and a logistic curve turns its margin into a score from 0 to 1.

Only letters of a word count, so marks between them don't hide it; letters that stand alone next to each
other are joined to one word.  Words of which less than 40% of
the subsequences occur in any landmark have similarity 0.  Training reads at most about ``TEXTS``
labelled texts, chosen by a hash of their ids.  Null and empty texts get the score of a text without
any known word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.tables import written
from ordermill.llm.textblocks import SpanHash, TextBlock, text_blocks

TEXTS = 20_000
LANDMARKS = 128
THRESHOLD = 0.3
DECAY = 0.9
#: Second and third letter of a subsequence, counted from its first.
GAPS = tuple((j, k) for k in range(2, 5) for j in range(1, k))
LEAST_KNOWN = 0.4
CODES = 1 << 15

#: Letters as numbers from 1 to 31, bytes of other scripts folded into the last five; 0 is no letter.
_LETTER = np.zeros(256, np.uint8)
_LETTER[128:] = 27 + np.arange(128) % 5
_LETTER[97:123] = _LETTER[65:91] = range(1, 27)


@dataclass
class Words:
    """Words as runs of letter numbers: word i is ``letters[starts[i]:ends[i]]``."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, words: list[bytes]) -> Words:
        """Words given as strings of letter numbers."""
        raw = [np.frombuffer(w, np.uint8) for w in words]
        ends = np.cumsum([len(w) for w in raw])
        return cls(np.concatenate(raw), np.append(0, ends[:-1]), ends)

    def take(self, rows: np.ndarray) -> Words:
        """Some of the words, over the same letters."""
        return Words(self.letters, self.starts[rows], self.ends[rows])

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each gap pattern: word numbers, codes of the subsequences, and their weight."""
        sizes = self.ends - self.starts
        rows = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes - self.starts, sizes)
        left = np.repeat(self.ends, sizes) - at
        letters = self.letters.astype(np.uint16)
        for j, k in GAPS:
            fits = left > k
            i = at[fits]
            yield rows[fits], letters[i] << 10 | letters[i + j] << 5 | letters[i + k], DECAY**k

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers in order, codes and weights of all subsequences; a word's weights have length 1."""
        rows, codes, weights = (np.concatenate(x) for x in zip(*((r, c, np.full(len(r), w)) for r, c, w in self.subsequences())))
        keys, where = np.unique(rows * CODES + codes, return_inverse=True)
        weights = np.bincount(where, weights)
        rows, codes = keys // CODES, keys % CODES
        length = np.sqrt(np.bincount(rows, weights**2, len(self.starts)))
        return rows, codes, (weights / length[rows]).astype(np.float32)


def block_words(block: TextBlock) -> tuple[Words, np.ndarray, np.ndarray]:
    """The different words of a block, for each word of its texts which it is, and each text's first word."""
    letters = _LETTER[block.data]
    kept = np.append(0, np.cumsum(letters > 0))
    letters = letters[letters > 0]
    starts, ends = kept[block.word_starts], kept[block.word_ends]
    text = np.searchsorted(block.word_offsets, np.arange(len(starts)), "right") - 1
    starts, ends, text = (x[ends > starts] for x in (starts, ends, text))
    alone = ends - starts == 1
    joins = np.append(False, alone[1:] & alone[:-1] & (text[1:] == text[:-1]))[: len(starts)]
    starts, ends, text = starts[~joins], ends[~np.append(joins[1:], False)[: len(ends)]], text[~joins]
    _, first, which = np.unique(SpanHash(letters)(starts, ends), return_index=True, return_inverse=True)
    return Words(letters, starts[first], ends[first]), which, np.searchsorted(text, np.arange(len(block) + 1))


class Landmarks:
    """Similarities of words and texts with a fixed list of words."""

    def __init__(self, words: list[bytes]):
        self.words = words
        self._features = np.zeros((CODES, len(words)), np.float32)
        if words:
            rows, codes, weights = Words.of(words).features()
            self._features[codes, rows] = weights
        self._known = self._features.any(axis=1)

    def kernel(self) -> np.ndarray:
        """The landmarks' similarities with each other."""
        return self._features.T @ self._features

    def similar(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The words that share enough with landmarks, and their similarity with each."""
        known, total = np.zeros(len(words.starts)), np.full(len(words.starts), 1e-9)
        for rows, codes, weight in words.subsequences():
            total += weight * np.bincount(rows, minlength=len(total))
            known += weight * np.bincount(rows, self._known[codes], minlength=len(total))
        rows = np.flatnonzero(known >= LEAST_KNOWN * total)
        found = np.zeros((len(rows), len(self.words)), np.float32)
        for first in range(0, len(rows), 1000):
            part, codes, weights = words.take(rows[first : first + 1000]).features()
            known = self._known[codes]
            part, codes, weights = part[known], codes[known], weights[known]
            at, starts = np.unique(part, return_index=True)
            found[first + at] = np.add.reduceat(self._features[codes] * weights[:, None], starts)
        return rows, found

    def texts(self, block: TextBlock) -> np.ndarray:
        """For each text and landmark the similarity of the text's most similar word."""
        words, which, at = block_words(block)
        out = np.zeros((len(block), len(self.words)), np.float32)
        if len(words.starts) and self.words:
            rows, similarity = self.similar(words)
            place = np.full(len(words.starts), -1)
            place[rows] = np.arange(len(rows))
            used = np.flatnonzero(place[which] >= 0)
            text = np.searchsorted(at, used, "right") - 1
            pairs = np.unique(np.stack([text, place[which[used]]]), axis=1)
            if pairs.size:
                texts, first = np.unique(pairs[0], return_index=True)
                out[texts] = np.maximum.reduceat(similarity[pairs[1]], first)
        return out


@dataclass
class Model:
    """Landmarks with the weight of each and the curve that turns their sum into a score."""

    landmarks: Landmarks
    weights: np.ndarray
    offset: float

    def scores(self, block: TextBlock) -> np.ndarray:
        margin = self.landmarks.texts(block) @ self.weights + self.offset
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of a block each word stands."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for block in text_blocks(batch["text"]):
            words, which, at = block_words(block)
            text = np.searchsorted(at, np.arange(len(which)), "right") - 1
            pairs = np.unique(np.stack([which, text]), axis=1)
            toxic = labels[block.first_row + pairs[1]] > 0
            names = [words.letters[a:b].tobytes() for a, b in zip(words.starts, words.ends)]
            counts = [np.bincount(pairs[0], x, len(names)).astype(np.int64) for x in (toxic, ~toxic)]
            yield pa.RecordBatch.from_pydict({"word": pa.array(names, pa.binary()), "toxic": pa.array(counts[0]), "other": pa.array(counts[1])})


def choose_landmarks(sample: DataFrame, n: int = LANDMARKS) -> list[bytes]:
    """The most frequent words that are typical of toxic texts, with 3 to 30 letters."""
    counts = sample.select("text", "label").mapInArrow(_word_counts, "word binary, toxic bigint, other bigint")
    counts = counts.where("length(word) between 3 and 30").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    typical = counts.where("toxic >= 4 and toxic >= 4 * other").orderBy(F.desc("toxic"), "word").limit(n)
    return [bytes(r.word) for r in typical.collect()]


def train(labelled: DataFrame, texts: int = TEXTS) -> Model:
    """A model from rows with doc_id, text and toxic (0 or 1)."""
    labelled = labelled.where("toxic is not null and text is not null")
    n = labelled.count()
    chosen = F.xxhash64("doc_id") / 2.0**64 + 0.5 < texts / max(n, 1)
    sample = written(labelled.where(chosen).select("text", F.col("toxic").cast("double").alias("label")), "labelled-texts")
    share = sample.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):  # nothing to tell apart
        return Model(Landmarks([]), np.zeros(0), {None: -5.0, 0.0: -5.0, 1.0: 5.0}[share])
    landmarks = Landmarks(choose_landmarks(sample))
    if not landmarks.words:
        return Model(landmarks, np.zeros(0), float(np.log(share / (1 - share))))
    values, vectors = np.linalg.eigh(landmarks.kernel())
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                rows = landmarks.texts(block).astype(np.float64) @ root
                yield pa.RecordBatch.from_arrays([batch["label"].slice(block.first_row, len(block)), pa.array(list(rows))], ["label", "features"])

    rows = sample.mapInArrow(described, "label double, features array<double>").select("label", array_to_vector("features").alias("features"))
    rows = rows.withColumn("weight", F.when(F.col("label") > 0, 0.5 / share).otherwise(0.5 / (1 - share))).persist()
    try:
        machine = LinearSVC(regParam=3e-3, maxIter=30, weightCol="weight", standardization=False).fit(rows)
        margins = machine.transform(rows).select("label", F.col("rawPrediction").alias("margins"))
        curve = LogisticRegression(featuresCol="margins", regParam=1e-4).fit(margins)
    finally:
        rows.unpersist()
    # The raw prediction holds the margin with both signs.
    slope = curve.coefficients[1] - curve.coefficients[0]
    weights = root @ machine.coefficients.toArray() * slope
    return Model(landmarks, weights, float(machine.intercept * slope + curve.intercept))


def score(docs: DataFrame, model: Model, keep: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id``, the columns ``keep``, ``score`` and ``predicted`` of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", *(keep or {})]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                own = batch.slice(block.first_row, len(block))
                yield pa.RecordBatch.from_pydict({c: own[c] for c in names} | {"score": pa.array(shared.value.scores(block), pa.float64())})

    rows = docs.select("doc_id", *(c.alias(name) for name, c in (keep or {}).items()), "text")
    scored = rows.mapInArrow(run, rows.select(*names, F.lit(0.0).alias("score")).schema)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
