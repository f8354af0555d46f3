"""Secret scan: a random forest removes false positives from the candidates.

Candidates have eight or more characters.  They are words with a digit, of ``name=value`` only the value,
and with or without digits keys in a format that issuers publish and values given to a name such as
``password``, as in ``name=value`` or ``name: value``.  Each is described by its length, its character transitions, how
much of it the most frequent words of the corpus cover, whether it looks like a path, address, number or code, and its
neighbouring words.

The forest is trained on findings labelled by hand (``secret_examples``) and, so that it knows what is harmless in the
corpus at hand, on its candidates where ``label_by_format`` is sure of them, ``FINDINGS`` at most.  Keys in an issuer's
format are secrets whatever the forest says.

Null and empty texts hold no secrets.  Repeated rows are all scanned.  Texts keep everything but the
secrets themselves, which become ``[SECRET]``.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.secret_examples import LABELLED
from ordermill.llm.tables import packed, unpacked, with_text, written
from ordermill.llm.textblocks import TextBlock, text_blocks

FINDINGS = 20_000
#: Frequent words that count as a dictionary.
WORDS = 20_000
#: A finding labelled by hand counts as many from the corpus.
BY_HAND = 10
TREES = 20
MASK = b"[SECRET]"

_IS_DIGIT = np.zeros(256, bool)
_IS_DIGIT[48:58] = True
_NAMED = re.compile(rb"""^["'(]*([A-Za-z][\w.-]*)["']?[=:]+["']?(.+)$""", re.S)
_EDGES = b"\"'`,;:.!?()[]{}<>"
_CREDENTIAL = re.compile(rb"pass|pwd|token|secret|key|auth|bearer|credential", re.I)
#: Formats of keys and tokens that their issuers document.
_ISSUED = re.compile(rb"(AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abps]-[\w-]{10,}|sk_live_\w{16,}|AIza[\w-]{35}|eyJ[\w-]+\.[\w-]+\.[\w-]+")
#: What issued keys begin with.
_BEGINNINGS = (b"AKIA", b"ASIA", b"ghp_", b"gho_", b"ghu_", b"ghs_", b"ghr_", b"xox", b"sk_live_", b"AIza", b"eyJ")
#: Ends of names whose values give access, whatever they look like.
_ACCESS = rb"(?:(?<![a-z])pass|passw(?:or)?d|passphrase|passcode|pwd|secret|token|credentials?|(?:api|access|secret|private|auth|account|master)[_.-]?key)"
_GIVES_ACCESS = re.compile(_ACCESS + rb"$", re.I)
_GIVEN = re.compile(rb"""([\w.-]*""" + _ACCESS + rb""")["']?(\s*[=:]+\s*["'(]*)$""", re.I)
_INSIDE = re.compile(
    rb"(?<![A-Za-z0-9])(?P<issued>" + _ISSUED.pattern + rb")(?![A-Za-z0-9])"
    rb"|(?i:" + _ACCESS + rb""")["']?[=:]+(?:["'](?P<quoted>[^"']{8,})|(?P<plain>[^"'].{7,}))""", re.S
)
#: Credential names that are words of ordinary prose.
_ORDINARY = (b"pass", b"secret", b"token", b"credential", b"credentials")
#: Values that name or count something and give no access.
_HARMLESS = re.compile(rb"[^@]+@[^@]+\.\w+|[\d.,:/()+-]+|\w+://\S+|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|(.)\2{5,}.*|[A-Za-z.,-]*\d{1,4}[.,]?")
#: Code that reads a value, and what stands in for one.
_STANDS_IN = re.compile(rb"[$%{<].*|[a-z_]\w*(\.[a-z_]\w*)+|(your|my|the)[_-].*|(\*|x){6,}", re.I)
_LETTERS = re.compile(r"[^\W\d_]{3,}")

FEATURES = ("length", "switches", "digits", "distinct", "entropy", "covered", "path", "address", "named", "before", "upper", "signs", "called", "issued")


def _classes(value: bytes) -> list[int]:
    return [0 if 48 <= b < 58 else 1 if 97 <= b < 123 else 2 if 65 <= b < 91 else 3 for b in value]


def describe(value: bytes, name: bytes, before: bytes, after: bytes, words: frozenset[str]) -> list[float]:
    """The features of a candidate with the name it is given to, the two words before it and the character after it."""
    kinds, n = _classes(value), len(value)
    counts = Counter(value).values()
    return [
        float(n),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, n - 1),
        kinds.count(0) / n,
        len(counts) / n,
        -sum(c / n * math.log2(c / n) for c in counts),
        sum(len(w) for w in _LETTERS.findall(value.decode(errors="ignore").lower()) if w in words) / n,
        float(value.count(b"/") + value.count(b".") + value.count(b"\\")),
        float(b"@" in value or b"://" in value),
        2.0 if _GIVES_ACCESS.search(name) else float(bool(_CREDENTIAL.search(name))),
        float(bool(_CREDENTIAL.search(before))),
        kinds.count(2) / n,
        float(sum(b in b"$_%{}<>()[]" for b in value)),
        float(after in (b"(", b"[")),
        float(bool(_ISSUED.fullmatch(value))),
    ]


def _words_to_read(block: TextBlock) -> np.ndarray:
    """Numbers of the words that have a digit, a colon or an equals sign, follow one of those signs or may be issued."""
    starts, ends = block.word_starts, block.word_ends
    is_sign = (block.data == 58) | (block.data == 61)
    signs = np.append(0, np.cumsum(is_sign | _IS_DIGIT[block.data]))
    asked = signs[ends] > signs[starts]
    asked[1:] |= is_sign[ends[:-1] - 1]
    data = block.data.tobytes()
    for beginning in _BEGINNINGS:
        at = data.find(beginning)
        while at >= 0:
            asked[np.searchsorted(starts, at, "right") - 1] = True
            at = data.find(beginning, at + 1)
    return np.flatnonzero(asked & (ends - starts >= 8))


def _parts(word: bytes) -> Iterator[tuple[int, int]]:
    """Issued keys and values given to credential names, and what stands between them."""
    last = 0
    for m in _INSIDE.finditer(word):
        start, end = m.span(m.lastgroup)
        yield last, start
        yield start, end
        last = end
    yield last, len(word)


def _name_before(text: bytes, value: bytes) -> bytes:
    """The credential name that ``text`` gives the value to, if it ends so."""
    given = _GIVEN.search(text[-100:])
    # Prose has "the secret: patience" too.
    if not given or (given[1].lower() in _ORDINARY and given[2] == b": " and value.isalpha()):
        return b""
    return given[1]


def candidates(block: TextBlock, words: frozenset[str] = frozenset()) -> Iterator[tuple[int, int, int, bytes, list[float]]]:
    """Text number, first and last byte within the text, value and features of each candidate."""
    starts, ends = block.word_starts, block.word_ends
    for w in _words_to_read(block).tolist():
        text = int(np.searchsorted(block.word_offsets, w, "right")) - 1
        first = int(block.word_offsets[text])
        word = block.data[starts[w] : ends[w]].tobytes()
        before = block.data[starts[max(first, w - 2)] : starts[w]].tobytes()
        for a, b in _parts(word):
            start, value = int(starts[w]) + a, word[a:b]
            name = _name_before(before + word[:a], value)
            if not name and not _ISSUED.fullmatch(value) and (named := _NAMED.match(value)):
                name, value = named[1], named[2]
                start += named.start(2)
            start += len(value) - len(value.lstrip(_EDGES))
            value = value.strip(_EDGES)
            if len(value) >= 8 and (re.search(rb"\d", value) or _GIVES_ACCESS.search(name) or _ISSUED.fullmatch(value)):
                at = start - int(block.offsets[text])
                after = block.data[start + len(value) : min(start + len(value) + 1, ends[w])].tobytes()
                yield text, at, at + len(value), value, describe(value, name, before, after, words)


def label_by_format(value: bytes, features: list[float]) -> int | None:
    """1 for a secret, 0 for something else, None if the format doesn't tell."""
    if features[FEATURES.index("issued")]:
        return 1
    if features[FEATURES.index("called")] or _STANDS_IN.fullmatch(value):
        return 0
    if features[FEATURES.index("named")] == 2:
        return 1
    if _HARMLESS.fullmatch(value):
        return 0
    return 1 if features[FEATURES.index("named")] or features[FEATURES.index("before")] else None


def frequent_words(docs: DataFrame, words: int = WORDS) -> frozenset[str]:
    """The ``words`` most frequent words of the corpus, of three letters or more."""
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    counts = docs.select(word.alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return frozenset(r.word for r in counts.orderBy(F.desc("n"), "word").limit(words).collect())


def findings_by_hand(labelled: str, words: frozenset[str]) -> list[tuple[list[float], float]]:
    """Features and label of lines such as ``1 password=...``, the finding being the last candidate of its line."""
    lines = [line.partition(" ") for line in labelled.strip().splitlines()]
    last = {}
    for block in text_blocks(pa.array([text for _, _, text in lines])):
        last |= {block.first_row + text: features for text, _, _, _, features in candidates(block, words)}
    return [(last[i], float(label)) for i, (label, _, _) in enumerate(lines) if i in last]


def labelled_findings(docs: DataFrame, words: frozenset[str], findings: int = FINDINGS) -> DataFrame:
    """Up to ``findings`` different candidates of each label, chosen by a hash of their values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in text_blocks(batch["text"]):
                for _, _, _, value, features in candidates(block, words):
                    if (label := label_by_format(value, features)) is not None:
                        order = int.from_bytes(hashlib.md5(value).digest()[:7], "big")
                        found.append({"order": order, "features": features, "label": float(label)})
            if found:
                yield pa.RecordBatch.from_pylist(found, pa.schema([("order", pa.int64()), ("features", pa.list_(pa.float64())), ("label", pa.float64())]))

    rows = docs.select("text").mapInArrow(run, "order bigint, features array<double>, label double").dropDuplicates(["order"])
    half = findings // 2
    rows = written(rows, "labelled-findings")
    return rows.where("label = 0").orderBy("order").limit(half).union(rows.where("label = 1").orderBy("order").limit(half))


class Forest:
    """Trees as nested tuples (feature, threshold, left, right), with a class at each leaf."""

    def __init__(self, trees: list, words: frozenset[str] = frozenset()):
        self.trees, self.words = trees, words

    @classmethod
    def trained(cls, docs: DataFrame, trees: int = TREES) -> Forest:
        """Trained for these documents, on their clear findings and those labelled by hand."""
        words = frequent_words(docs)
        # Small corpora lack most words of these findings, large ones have them; the forest learns both cases.
        examples = findings_by_hand(LABELLED, words) + findings_by_hand(LABELLED, words | set(_LETTERS.findall(LABELLED.lower())))
        by_hand = docs.sparkSession.createDataFrame(examples * BY_HAND, "features array<double>, label double")
        findings = labelled_findings(docs, words).select("features", "label").union(by_hand)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=7)
        # The forest does not see what settles the case without it.
        seen = F.slice("features", 1, FEATURES.index("issued"))
        model = forest.fit(findings.select(array_to_vector(seen).alias("features"), "label"))
        lines = iter([x.strip() for x in model.toDebugString.splitlines() if re.match(r"\s*(If|Else|Predict)", x)])
        return cls([cls._read(lines) for _ in range(trees)], words)

    @classmethod
    def _read(cls, lines: Iterator[str]):
        line = next(lines)
        if line.startswith("Predict"):
            return float(line.split(":")[1])
        feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        left = cls._read(lines)
        next(lines)  # the matching Else
        return int(feature), float(threshold), left, cls._read(lines)

    def votes(self, features: list[float]) -> float:
        """The share of trees that take the candidate for a secret; 1 for keys in an issuer's format."""
        if features[FEATURES.index("issued")]:
            return 1.0
        total = 0.0
        for node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if features[node[0]] <= node[1] else node[3]
            total += node
        return total / len(self.trees)


def secrets(docs: DataFrame, forest: Forest) -> DataFrame:
    """One row per secret: document, place in the text's UTF-8 bytes, votes and the value's digest."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("votes", pa.float64()), ("value_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                rows = [
                    (batch["doc_id"][block.first_row + text].as_py(), start, end, votes, hashlib.sha256(value).hexdigest())
                    for text, start, end, value, features in candidates(block, forest.words)
                    if (votes := forest.votes(features)) > 0.5
                ]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, start bigint, end bigint, votes double, value_sha256 string")


def redacted(docs: DataFrame, forest: Forest) -> DataFrame:
    """The documents with every secret replaced, otherwise unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                texts: dict[int, bytes] = {}
                own = batch.slice(block.first_row, len(block))
                found = [x for x in candidates(block, forest.words) if forest.votes(x[4]) > 0.5]
                for text, start, end, *_ in reversed(found):  # from the end, so that earlier places stay valid
                    old = texts.get(text) or own["text"][text].as_py().encode()
                    texts[text] = old[:start] + MASK + old[end:]
                clean = own["text"].to_pylist()
                for row, text in texts.items():
                    clean[row] = text.decode()
                yield pa.RecordBatch.from_arrays([own["row"], pa.array(clean, pa.string())], ["row", "clean"])

    rows = packed(docs).select("row", F.col("row.text").alias("text"))
    return unpacked(rows.mapInArrow(run, rows.withColumnRenamed("text", "clean").schema).select(with_text(docs, "clean")), docs)
