"""Repair damaged conversations at the least cost, so that user and assistant take turns.

A repaired conversation is empty or reads: perhaps one system message, then user and assistant in
turn, the assistant last.  Roles are told by their first letter.  Per message the choices are: keep
it, give it the role of user or assistant, delete it, or insert an empty message before it.  Blank
and repeated messages must go; a message cut off before its sentence ended costs extra if it stays.

A message matters to that choice only by its role and its fault, which make a symbol.  Pairs of
symbols that are frequent in the conversations become rules, and pairs of those again.  A rule has a
matrix: for every state in which its messages may start and end, the least cost and the edits that
reach it.  It is computed once from the matrices of both halves, for all conversations that hold the
rule.

Messages are read by turn, those without a turn first; messages of one turn by role and then by a
digest of their text.  A null role or text is one space.  Repeated rows are repeated messages.  Extra
columns are ignored, and an empty table gives no rows.  The messages of a conversation pass through
one task as a stream; it holds a few bytes per message, as the result does.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WHITE_SPACE = " \t\n\x0b\f\r"
RETAG, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Rules that a worker keeps before it starts anew.
REMEMBERED = 100_000

# What has been read of a repaired conversation.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = _STATES = range(4)
# First letters of roles, at the index of the state that such a message leads to; any other is 0.
_INITIALS = " sua"
_FROM = {_SYSTEM: (_NOTHING,), _USER: (_NOTHING, _SYSTEM, _ASSISTANT), _ASSISTANT: (_USER,)}
# Symbols: a role's index, plus 4 if the message is cut off; or 8 for a message that must go.
_MUST_GO = 8
_BLANK, _DUPLICATE, _TRUNCATED = 1, 2, 3

Rope = str | tuple  # letters, or (length, left rope, right rope)
Edits = tuple[int, Rope] | None  # cost and letters of the edits, None where no edits lead


def _length(rope: Rope) -> int:
    return len(rope) if isinstance(rope, str) else rope[0]


def _joined(left: Rope, right: Rope) -> Rope:
    n = _length(left) + _length(right)
    return left + right if n <= 64 and isinstance(left, str) and isinstance(right, str) else (n, left, right)


def letters(rope: Rope) -> str:
    """The rope as one text."""
    parts, todo = [], [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            todo += part[2], part[1]
    return "".join(parts)


def _precedes(first: Rope, second: Rope) -> bool:
    """Whether a rope comes before another in the order of characters; parts that both share are skipped."""
    a, b = [first], [second]
    while a and b:
        x, y = a.pop(), b.pop()
        if x is y:
            continue
        if not isinstance(x, str) and (isinstance(y, str) or x[0] >= y[0]):
            a += x[2], x[1]
            b.append(y)
        elif not isinstance(y, str):
            a.append(x)
            b += y[2], y[1]
        else:
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x[:n] < y[:n]
            a += [x[n:]] if x[n:] else []
            b += [y[n:]] if y[n:] else []
    return bool(b)


def _better(a: Edits, b: Edits) -> Edits:
    """The cheaper edits, of equally cheap ones those whose letters come first."""
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return a if a[0] < b[0] else b
    return b if _precedes(b[1], a[1]) else a


def _then(a: Edits, b: Edits) -> Edits:
    return None if a is None or b is None else (a[0] + b[0], _joined(a[1], b[1]))


def _row_by(row: list[Edits], matrix: list[list[Edits]]) -> list[Edits]:
    return [reduce(_better, (_then(row[m], matrix[m][q]) for m in _STATES)) for q in _STATES]


def _product(a: list[list[Edits]], b: list[list[Edits]]) -> list[list[Edits]]:
    return [_row_by(row, b) for row in a]


def _matrix(edges: list[tuple[int, int, int, str]]) -> list[list[Edits]]:
    """The matrix of single edits (from, to, cost, letter)."""
    matrix = [[None] * len(_STATES) for _ in _STATES]
    for start, end, cost, letter in edges:
        matrix[start][end] = _better(matrix[start][end], (cost, letter))
    return matrix


_TURNS = [(start, end) for end in (_USER, _ASSISTANT) for start in _FROM[end]]
_INSERT_ONE = _matrix([(s, s, 0, "") for s in _STATES] + [(a, b, INSERT, "I") for a, b in _TURNS])
#: Any useful number of inserted messages: two lead from every state to every one that inserts reach.
_INSERTS = _product(_INSERT_ONE, _INSERT_ONE)


def _symbol_matrix(symbol: int) -> list[list[Edits]]:
    """What can be done with one message, after any inserts before it."""
    edges = [(s, s, DELETE, "D") for s in _STATES]
    if symbol != _MUST_GO:
        extra, role = CUT_OFF * (symbol >= 4), symbol % 4
        edges += [(s, role, extra, "K") for s in _FROM.get(role, ())]
        edges += [(a, b, RETAG + extra, "R") for a, b in _TURNS]
    return _product(_INSERTS, _matrix(edges))


class Grammar:
    """Rules for frequent pairs of symbols, each with its matrix."""

    def __init__(self):
        self.matrices = [_symbol_matrix(symbol) for symbol in range(_MUST_GO + 1)]
        self._rules: dict[tuple[int, int], int] = {}

    def rule(self, left: int, right: int) -> int:
        """The symbol that stands for a pair of symbols."""
        if (left, right) not in self._rules:
            self._rules[left, right] = len(self.matrices)
            self.matrices.append(_product(self.matrices[left], self.matrices[right]))
        return self._rules[left, right]

    def compress(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace every pair that stands twice or more within conversations (``owner``), until none does.

        A round replaces pairs in all places where neither neighbouring pair is more frequent.
        """
        symbols = symbols.astype(np.int64)
        while len(symbols) > 1:
            pairs, which, counts = np.unique(
                np.where(owner[1:] == owner[:-1], symbols[:-1] << 32 | symbols[1:], -1), return_inverse=True, return_counts=True
            )
            counts[pairs < 0] = 0
            if counts.max() < 2:
                break
            rank = np.empty(len(pairs), np.int64)
            rank[np.argsort(-counts, kind="stable")] = np.arange(len(pairs))
            ranks = np.where(counts >= 2, rank, len(pairs))[which]
            # Where a pair overlaps itself, as in a run of one symbol, every second place counts.
            new_run = np.r_[True, ranks[1:] != ranks[:-1]]
            run = np.cumsum(new_run) - 1
            start = np.flatnonzero(new_run)
            around = np.r_[len(pairs) + 1, ranks[start], len(pairs) + 1]
            best = (around[1:-1] < around[:-2]) & (around[1:-1] < around[2:]) & (around[1:-1] < len(pairs))
            at = np.flatnonzero(best[run] & ((np.arange(len(ranks)) - start[run]) % 2 == 0))
            used, place = np.unique(which[at], return_inverse=True)
            rules = [self.rule(int(pair >> 32), int(pair & 0xFFFFFFFF)) for pair in pairs[used]]
            symbols[at] = np.array(rules)[place]
            symbols, owner = np.delete(symbols, at + 1), np.delete(owner, at + 1)
        return symbols, owner

    def cheapest(self, symbols: list[int]) -> tuple[int, str]:
        """Least cost and letters of the edits that repair a conversation."""
        row = [(0, ""), None, None, None]
        for symbol in symbols:
            row = _row_by(row, self.matrices[symbol])
        row = _row_by(row, _INSERTS)
        cost, edits = _better(row[_NOTHING], row[_ASSISTANT])
        return cost, letters(edits)

    def repair(self, symbols: np.ndarray, starts: np.ndarray) -> list[tuple[int, str]]:
        """Cost and edits of each conversation; they lie one after another in ``symbols``."""
        if len(self.matrices) > REMEMBERED:
            self.__init__()
        owner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(symbols)]))
        symbols, owner = self.compress(symbols, owner)
        ends = np.searchsorted(owner, np.arange(len(starts)), "right").tolist()
        symbols = symbols.tolist()
        return [self.cheapest(symbols[a:b]) for a, b in zip([0, *ends], ends)]


def _changes(column: pa.Array) -> np.ndarray:
    """Where a value differs from the one before it, the first included."""
    a, b = column[1:], column[:-1]
    differ = pc.or_(pc.fill_null(pc.not_equal(a, b), False), pc.xor(pc.is_null(a), pc.is_null(b)))
    return np.r_[True, differ.to_numpy(zero_copy_only=False)][: len(column)]


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows again, cut only between conversations."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        starts = np.flatnonzero(_changes(batch["conv_id"]))
        if held and held[-1]["conv_id"][-1].as_py() != batch["conv_id"][0].as_py():
            yield pa.Table.from_batches(held)
            held = []
        if len(starts) > 1:
            yield pa.Table.from_batches([*held, batch.slice(0, starts[-1])])
            held = []
        held.append(batch.slice(starts[-1]))
    if held:
        yield pa.Table.from_batches(held)


_AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_grammar = Grammar()


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", *(field.split()[0] for field in _AUDIT.split(", "))]
    for table in _whole_conversations(batches):
        ids = table["conv_id"].combine_chunks()
        first = _changes(ids)
        starts = np.flatnonzero(first)
        turn = table["turn"].combine_chunks()
        has_turn = turn.is_valid().to_numpy(zero_copy_only=False)
        turn = pc.fill_null(turn, 0).to_numpy()
        # Rows are sorted by turn, nulls first: the last row has the greatest one.
        new_turn = has_turn & (first | np.r_[True, (turn[1:] != turn[:-1]) | ~has_turn[:-1]])
        ends = np.r_[starts[1:], len(ids)] - 1
        turnless = np.add.reduceat(~has_turn, starts, dtype=np.int64)
        least = turn[np.minimum(starts + turnless, ends)]
        gaps = np.where(has_turn[ends], turn[ends] - least + 1 - np.add.reduceat(new_turn, starts, dtype=np.int64), 0)
        role, fault = table["initial"].to_numpy(), table["fault"].to_numpy()
        legal = np.isin(role[:-1] * 4 + role[1:], [_SYSTEM * 4 + _USER, _USER * 4 + _ASSISTANT, _ASSISTANT * 4 + _USER])
        illegal = ~first & np.r_[False, ~legal]
        symbols = np.where(fault == _TRUNCATED, role + 4, np.where(fault > 0, _MUST_GO, role))
        costs, audits = zip(*_grammar.repair(symbols, starts))
        counts = [np.add.reduceat(flags, starts, dtype=np.int64) for flags in (fault == _BLANK, fault == _DUPLICATE, fault == _TRUNCATED, illegal)]
        columns = [ids.take(pa.array(starts)), *map(pa.array, (gaps, *counts)), pa.array(costs, pa.int64()), pa.array(audits)]
        yield pa.RecordBatch.from_arrays(columns, names)


def _id_type(conversations: DataFrame) -> tuple[str, pa.DataType]:
    """Conversations are numbered or named."""
    named = conversations.schema["conv_id"].dataType == StringType()
    return ("string", pa.string()) if named else ("long", pa.int64())


def _messages(conversations: DataFrame) -> DataFrame:
    """The columns that count, nulls replaced, with a digest of each text."""
    conv_id = F.col("conv_id").cast(_id_type(conversations)[0]).alias("conv_id")
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = conversations.select(conv_id, F.col("turn").cast("long").alias("turn"), role, text)
    return rows.withColumn("digest", F.unhex(F.sha2("text", 256)))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Rows that lie with their conversation, sorted."""
    return rows.sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "role", "digest")


def audits(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    ``conversations`` holds conv_id (a whole number or text), turn, role and text.  ``gaps`` counts
    missing turns, ``illegal`` neighbours that may not follow each other; ``blank``, ``duplicate`` and
    ``truncated`` count messages by their first fault.  ``audit`` has a letter per edit, in order:
    K(eep), R(etag), D(elete) and I(nsert); of equally cheap edits it takes those first in the order
    of characters.
    """
    visible = F.rtrim("text", F.lit(WHITE_SPACE))
    cut_off = ~F.substring(visible, -1, 1).isin(".", "!", "?")
    initial = F.greatest(F.instr(F.lit(_INITIALS), F.substring("role", 1, 1)) - 1, F.lit(0))
    rows = _messages(conversations).select(
        "conv_id", "turn", "role", "digest", initial.alias("initial"), (visible == "").alias("blank"), cut_off.alias("cut_off")
    )
    said = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first()))
    fault = F.when(F.col("blank"), _BLANK).when(said > 1, _DUPLICATE).when(F.col("cut_off"), _TRUNCATED).otherwise(0)
    # Rows move once: they lie with their conversation for the window as well.
    rows = _in_order(rows.repartition("conv_id").withColumn("fault", fault))
    return rows.select("conv_id", "turn", "initial", "fault").mapInArrow(_audited, f"conv_id {_id_type(conversations)[0]}, {_AUDIT}")


class _Repair:
    """The repaired messages of one conversation, told as its messages arrive."""

    def __init__(self, edits: str):
        self._edits, self._at, self._last = edits, 0, ""

    def _next_speaker(self) -> str:
        return "assistant" if self._last == "u" else "user"

    def inserted(self) -> Iterator[tuple[str, str]]:
        """Messages to insert here."""
        while self._edits.startswith("I", self._at):
            role = self._next_speaker()
            self._at, self._last = self._at + 1, role[0]
            yield role, ""

    def message(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        """What the conversation's next message becomes."""
        yield from self.inserted()
        edit = self._edits[self._at]
        self._at += 1
        if edit != "D":
            role = role if edit == "K" else self._next_speaker()
            self._last = role[0]
            yield role, text


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple[str, str]]]]:
    """The rows of ``_with_audits``: each conversation's audit, with the repaired messages that a row leads to."""
    audit, repair = None, _Repair("")
    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is None:
                yield audit, repair.message(row["role"], row["text"])
            else:
                if audit:
                    yield audit, repair.inserted()
                audit, repair = {"conv_id": row["conv_id"], **row["audit"]}, _Repair(row["audit"]["audit"])
    if audit:
        yield audit, repair.inserted()


def _with_audits(conversations: DataFrame) -> DataFrame:
    """All messages, those of a conversation behind its audit."""
    found = audits(conversations)
    told = found.select("conv_id", F.struct(*found.columns[1:]).alias("audit"))
    rows = told.unionByName(_messages(conversations), allowMissingColumns=True).withColumn("is_message", F.col("audit").isNull())
    return _in_order(rows.repartition("conv_id"), "is_message").select("conv_id", "audit", "role", "text")


def _batch(rows: list[tuple], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    ids, *columns = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *map(pa.array, columns)], names)


def repaired(conversations: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (from 0), ``role`` and ``text``."""
    kind, id_type = _id_type(conversations)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "turn", "role", "text"]
        rows, size, told, turn = [], 0, None, 0
        for audit, messages in _repaired(batches):
            told, turn = audit, turn if audit is told else 0
            for role, text in messages:
                rows.append((audit["conv_id"], turn, role, text))
                turn, size = turn + 1, size + len(text) + 100
            if size > 1 << 20:
                yield _batch(rows, names, id_type)
                rows, size = [], 0
        if rows:
            yield _batch(rows, names, id_type)

    return _with_audits(conversations).mapInArrow(run, f"conv_id {kind}, turn long, role string, text string")


def report(conversations: DataFrame) -> DataFrame:
    """``audits``, and in ``repaired_sha256`` the digest of each repaired conversation.

    The digest is that of its messages as ``role:text``, joined by line ends.
    """
    kind, id_type = _id_type(conversations)
    schema = f"conv_id {kind}, {_AUDIT}, repaired_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in schema.split(", ")]
        rows, told, digest, joint = [], None, None, b""
        for audit, messages in _repaired(batches):
            if audit is not told:
                rows += [(*told.values(), digest.hexdigest())] if told else []
                told, digest, joint = audit, hashlib.sha256(), b""
                if len(rows) >= 10_000:
                    yield _batch(rows, names, id_type)
                    rows = []
            for role, text in messages:
                digest.update(joint + f"{role}:{text}".encode())
                joint = b"\n"
        if told:
            yield _batch([*rows, (*told.values(), digest.hexdigest())], names, id_type)

    return _with_audits(conversations).mapInArrow(run, schema)
