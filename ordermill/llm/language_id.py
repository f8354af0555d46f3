"""Language identification by n-gram filters that answer for all languages at once.

Texts are reduced to letters in words with single spaces between them and read as runs of four
bytes.  For each language the runs that make up at least ``LEAST_SHARE`` of its training text go
into a Bloom filter; there can be at most 1 / ``LEAST_SHARE`` of them.  The filters are bit-sliced:
one lookup returns a bit for every language whose filter holds the run.  A text's language is the
one with the largest share of runs found, each share corrected for the filter's false positives.

Training reads a bounded sample: about ``TEXTS`` texts of each language, chosen by a hash of their
id.  A text that is null or has no letter is ``und`` with score 0.  A text with letters of which no
run is known gets the language with the most training texts.  Ties go to the first language by name.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.textblocks import TextBlock, mix, text_blocks

TEXTS = 5_000
LEAST_SHARE = 2e-5
#: Slots of each filter, a power of two; two of them are set for a run.
SLOTS = 1 << 20

#: Letters in lower case and all bytes of other scripts as they are; the rest parts words.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[128:] = range(128, 256)
_LETTERS[97:123] = _LETTERS[65:91] = range(97, 123)


def runs(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The four-byte runs of all texts, and where each text's begin."""
    # A space before each text; one more ends the last.
    data = np.insert(_LETTERS[block.data], block.offsets, 32)
    begins = block.offsets + np.arange(len(block.offsets))
    spaces = data == 32
    kept = ~spaces | ~np.append(False, spaces[:-1])
    kept[begins] = True
    data, begins = data[kept].astype(np.uint32), np.append(0, np.cumsum(kept))[begins]
    found = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:] if len(data) > 3 else data[:0]
    return found, begins


def _text_runs(found: np.ndarray, begins: np.ndarray, i: int) -> np.ndarray:
    """The runs of text i: all that end no later than the space after it."""
    return found[begins[i] : max(begins[i], begins[i + 1] - 2)]


def _slots(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = mix(found.astype(np.uint64))
    return h & np.uint64(SLOTS - 1), h >> np.uint64(40) & np.uint64(SLOTS - 1)


@dataclass
class Languages:
    """Names in order, the filters with one bit per language, and each filter's false positive rate."""

    names: list[str]
    filters: np.ndarray
    false_positives: np.ndarray
    most_common: int

    @classmethod
    def of(cls, grams: dict[str, np.ndarray], most_common: str | None) -> Languages:
        names = sorted(grams)
        filters = np.zeros((-(-len(names) // 8), SLOTS), np.uint8)
        for i, name in enumerate(names):
            for slots in _slots(grams[name]):
                filters[i // 8, slots] |= np.uint8(1 << i % 8)
        filled = np.array([(filters[i // 8] >> i % 8 & 1).mean() for i in range(len(names))])
        return cls(names, filters, filled**2, names.index(most_common) if names else -1)

    def shares(self, block: TextBlock) -> np.ndarray:
        """For each text and language the corrected share of runs that the language has."""
        found, begins = runs(block)
        first, second = _slots(found)
        out = np.zeros((len(block), len(self.names)))
        bits = np.arange(256)[:, None] >> np.arange(8) & 1
        for i in range(len(self.filters)):
            masks = self.filters[i][first] & self.filters[i][second]
            for row in range(len(block)):
                of = _text_runs(masks, begins, row)
                if len(of):
                    part = out[row, 8 * i : 8 * i + 8]
                    part += (np.bincount(of, minlength=256) @ bits / len(of))[: len(part)]
        return np.maximum((out - self.false_positives) / (1 - self.false_positives), 0)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for block in text_blocks(batch["text"]):
            found, begins = runs(block)
            own = langs[block.first_row : block.first_row + len(block)]
            for lang in sorted(set(own)):
                grams, n = np.unique(np.concatenate([_text_runs(found, begins, i) for i in np.flatnonzero(own == lang)]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams)), "gram": pa.array(grams, pa.int64()), "n": pa.array(n, pa.int64())})


def learn(labelled: DataFrame, texts: int = TEXTS, least_share: float = LEAST_SHARE) -> Languages:
    """Filters from rows with doc_id, text and lang; rows without a language are left out."""
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    totals = Counter({r.lang: r.n for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()})
    if not totals:
        return Languages.of({}, None)
    share = F.create_map(*(F.lit(x) for lang, n in totals.items() for x in (lang, texts / n)))[F.col("lang")]
    sample = labelled.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 < share)
    counts = sample.mapInArrow(_counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    sums = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(sums, "lang").where(F.col("n") >= least_share * F.col("total")).groupBy("lang").agg(F.collect_list("gram").alias("grams"))
    grams = {r.lang: np.array(r.grams, np.uint32) for r in common.collect()}
    return Languages.of({lang: grams.get(lang, np.empty(0, np.uint32)) for lang in totals}, max(sorted(totals), key=totals.__getitem__))


def predict(docs: DataFrame, languages: Languages, keep: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id``, the columns ``keep``, ``lang_pred`` and ``score`` of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(languages)
    names = ["doc_id", *(keep or {})]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lettered = batch["lettered"].to_numpy(zero_copy_only=False)
            for block in text_blocks(batch["text"]):
                own = batch.slice(block.first_row, len(block))
                shares = known.shares(block)
                langs, scores = ["und"] * len(block), np.zeros(len(block))
                for i, of in enumerate(shares if known.names else ()):
                    if lettered[block.first_row + i]:
                        best = int(of.argmax()) if of.any() else known.most_common
                        langs[i] = known.names[best]
                        scores[i] = of[best] / of.sum() if of.any() else 1 / len(known.names)
                yield pa.RecordBatch.from_pydict({c: own[c] for c in names} | {"lang_pred": pa.array(langs), "score": pa.array(scores)})

    rows = docs.select("doc_id", *(c.alias(name) for name, c in (keep or {}).items()), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    schema = rows.select(*names, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(run, schema)
