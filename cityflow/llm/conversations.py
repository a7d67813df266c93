"""Repair of conversations: the cheapest edits that make speakers take turns.

A repaired conversation is empty, or an optional system message followed by
pairs of a user's and an assistant's message. Rows can be kept (0), given the
role user or assistant (2), deleted (3; blank and duplicate rows always are) or
preceded by an empty message (2); a truncated row that stays costs 1 more.

Each row is a symbol of its role and fault, and a symbol is a matrix: the
cheapest edits from every state of the turn-taking to every other. Matrices
multiply by adding costs and joining edits, so a pair of symbols that occurs
again and again needs one product only: frequent pairs become rules of a
grammar (Re-Pair), each rule has one matrix, made from those of its two parts,
and all conversations that a task reads share them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityflow.llm.workspace import Workspace, bounded_text_batches

SPACES = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

# Turn-taking: nothing yet, a system message, a user's message, an assistant's message.
STATES, FINAL = 4, (0, 3)
_AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
# Symbols: 0 must be deleted, then each role (s, u, a, any other) whole and truncated.
_ROLES = "sua?"


class Edits:
    """Edit letters in order, held as a tree whose parts are shared between results."""

    __slots__ = ("left", "right", "size", "hash")
    _MOD = (1 << 61) - 1

    def __init__(self, left, right=None):
        self.left, self.right = left, right
        if right is None:
            self.size, self.hash = len(left), ord(left) if left else 0
        else:
            self.size = left.size + right.size
            self.hash = (left.hash * pow(1_000_003, right.size, self._MOD) + right.hash) % self._MOD

    def __add__(self, other: "Edits") -> "Edits":
        return self if not other.size else other if not self.size else Edits(self, other)

    def text(self) -> str:
        out, waiting = [], [self]
        while waiting:
            part = waiting.pop()
            if part.right is None:
                out.append(part.left)
            else:
                waiting += (part.right, part.left)
        return "".join(out)

    def __lt__(self, other: "Edits") -> bool:
        """Order of the texts; equal parts are passed over by their hashes."""
        mine, theirs = [self], [other]
        while mine and theirs:
            a, b = mine.pop(), theirs.pop()
            if a.size == b.size and a.hash == b.hash:
                continue
            if a.right is None and b.right is None:
                return a.left < b.left
            if b.right is None or (a.right is not None and a.size >= b.size):
                mine += (a.right, a.left)
                theirs.append(b)
            else:
                theirs += (b.right, b.left)
                mine.append(a)
        return bool(theirs)


NONE = Edits("")
Matrix = list[dict[int, tuple[int, Edits]]]  # by state before: state after -> cost and edits


def _better(row: dict[int, tuple[int, Edits]], state: int, cost: int, edits: Edits) -> None:
    known = row.get(state)
    if known is None or cost < known[0] or (cost == known[0] and edits < known[1]):
        row[state] = (cost, edits)


def times(first: Matrix, second: Matrix) -> Matrix:
    """Cheapest edits over both parts; of equal costs the least letters.

    Two ways of one cost through the same rows have equally many letters, so
    the least whole is made of the least parts.
    """
    out: Matrix = []
    for row in first:
        best: dict[int, tuple[int, Edits]] = {}
        for middle, (cost, edits) in row.items():
            for state, (more, rest) in second[middle].items():
                total = cost + more
                if state not in best or total <= best[state][0]:
                    _better(best, state, total, edits + rest)
        out.append(best)
    return out


def _insertions() -> Matrix:
    """Fewest inserted messages between states."""
    out: Matrix = [{s: (0, NONE)} for s in range(STATES)]
    for row in out:
        waiting = [*row]
        for state in waiting:
            for role in "ua":
                after = _AFTER[role].get(state)
                if after is not None and after not in row:
                    row[after] = (row[state][0] + COSTS[INSERT], row[state][1] + Edits(INSERT))
                    waiting.append(after)
    return out


def _edits_of(symbol: int) -> Matrix:
    """One row, and insertions before it."""
    role, truncated = _ROLES[(symbol - 1) // 2], (symbol - 1) % 2 * TRUNCATED_COST
    own: Matrix = []
    for state in range(STATES):
        row = {state: (COSTS[DELETE], Edits(DELETE))}
        if symbol:
            for to in "ua":
                if state in _AFTER[to]:
                    _better(row, _AFTER[to][state], COSTS[REROLE] + truncated, Edits(REROLE))
            if state in _AFTER.get(role, ()):
                _better(row, _AFTER[role][state], COSTS[KEEP] + truncated, Edits(KEEP))
        own.append(row)
    return times(_INSERT, own)


_INSERT = _insertions()
SYMBOLS = [_edits_of(s) for s in range(1 + 2 * len(_ROLES))]


def repair_grammar(symbols: np.ndarray, first_rule: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replaces pairs of neighbours that occur twice or more by new symbols, the most frequent first.

    Negative symbols part sequences. Returns the shorter array and the pair
    behind every new symbol, counted from first_rule. Pairs that cannot overlap
    are replaced together, so that few passes over the array are needed.
    """
    rules: list[tuple[int, int]] = []
    symbols = symbols.astype(np.int64)
    while len(symbols) > 1:
        width = first_rule + len(rules)
        inside = (symbols[:-1] >= 0) & (symbols[1:] >= 0)
        codes = np.where(inside, symbols[:-1] * width + symbols[1:], -1)
        pairs, counts = np.unique(codes[inside], return_counts=True)
        frequent = np.flatnonzero(counts > 1)
        chosen, lefts, rights = {}, set(), set()
        for i in frequent[np.argsort(-counts[frequent], kind="stable")]:
            left, right = divmod(int(pairs[i]), width)
            if left in rights or right in lefts or (left == right and chosen):
                continue
            chosen[int(pairs[i])] = width + len(chosen)
            rules.append((left, right))
            lefts.add(left)
            rights.add(right)
            if left == right:
                break
        if not chosen:
            break
        wanted = np.array(sorted(chosen))
        at = np.searchsorted(wanted, codes).clip(max=len(wanted) - 1)
        hit = np.flatnonzero(wanted[at] == codes)
        if left == right:  # in a run of one symbol only every other pair
            new_run = np.concatenate(([True], np.diff(hit) > 1))
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run_start) % 2 == 0]
        symbols[hit] = np.array([chosen[int(w)] for w in wanted])[at[hit]]
        symbols = np.delete(symbols, hit + 1)
    return symbols, rules


def cheapest_edits(sequences: list[bytes]) -> list[tuple[int, str]]:
    """Cost and edit letters for every sequence of symbols, one byte each."""
    distinct = sorted(set(sequences))
    flat = np.frombuffer(b"\xff".join([*distinct, b""]), np.uint8).astype(np.int64)
    left, rules = repair_grammar(np.where(flat == 255, -1, flat), len(SYMBOLS))
    matrices = SYMBOLS.copy()
    for first, second in rules:
        matrices.append(times(matrices[first], matrices[second]))
    results, way = [], [{0: (0, NONE)}]
    for symbol in left.tolist():
        if symbol >= 0:
            way = times(way, [matrices[symbol][s] for s in range(STATES)])
            continue
        ends: dict[int, tuple[int, Edits]] = {}
        for state, (cost, edits) in times(way, _INSERT)[0].items():
            if state in FINAL:
                _better(ends, 0, cost, edits)
        results.append((ends[0][0], ends[0][1].text()))
        way = [{0: (0, NONE)}]
    known = dict(zip(distinct, results))
    return [known[s] for s in sequences]


def _stripped(text: Column) -> Column:
    return F.rtrim(text, F.lit(SPACES))


def _diagnosed(rows: DataFrame) -> DataFrame:
    """symbol, fault and role initial of every row; the rows of a conversation lie together, in order."""
    rows = rows.select(
        "conv_id", "turn", "present", F.substring("role", 1, 1).alias("initial"), F.sha2("role", 256).alias("speaker"),
        F.sha2("text", 256).alias("said"), (_stripped(F.col("text")) == "").alias("is_blank"),
        (~F.substring(_stripped(F.col("text")), -1, 1).isin(*".!?")).alias("is_open")).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "present", "speaker", "said").orderBy("turn")) > 1
    fault = F.when(F.col("is_blank"), 1).when(again, 2).when(F.col("is_open"), 3).otherwise(0)
    return rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "speaker", "said").select(
        "conv_id", "turn", "present", "initial", F.col("fault").cast("int").alias("fault"))


_LEGAL = {"su", "ua", "au"}
_PLAN = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
_ROWS_TOGETHER = 200_000


class _Tally:
    """What is kept of one conversation while its rows pass by: a byte for each row, and sums."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.symbols, self.faults, self.illegal = conv_id, bytearray(), [0, 0, 0, 0], 0
        self.before: str | None = None
        self.first = self.last = None
        self.turns = 0

    def add(self, turn: int | None, initial: str, fault: int) -> None:
        self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + initial not in _LEGAL
        self.before = initial
        role = _ROLES.find(initial) if initial and initial in "sua" else 3
        self.symbols.append(0 if fault in (1, 2) else 1 + 2 * role + (fault == 3))
        if turn is not None and turn != self.last:  # turns ascend
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1

    def row(self, cost: int, audit: str) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults[1:], self.illegal, cost, audit)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def finished(tallies: list[_Tally]) -> pa.RecordBatch:
        edits = cheapest_edits([bytes(t.symbols) for t in tallies])
        rows = [t.row(*e) for t, e in zip(tallies, edits)]
        names = [c.split()[0] for c in _PLAN.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n == "audit" else pa.int64())
                                           for n, c in zip(names, zip(*rows))], names)

    done: list[_Tally] = []
    now, held = None, 0
    for batch in batches:
        for conv_id, turn, present, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    done.append(now)
                if held > _ROWS_TOGETHER:
                    yield finished(done)
                    done, held = [], 0
                now = _Tally(conv_id)
            held += 1
            if present:
                now.add(turn, initial, fault)
    if now is not None:
        yield finished([*done, now])


class _Replay:
    """Digest of one repaired conversation: applies its edit letters to its rows as they come."""

    def __init__(self, plan: dict):
        self.plan, self.audit, self.at, self.turns = plan, plan["audit"], 0, 0
        self.digest, self.between = hashlib.sha256(), b""

    def _say(self, role: str, text: str) -> None:
        self.digest.update(b"".join((self.between, role.encode(), b":", text.encode())))
        self.between = b"\n"

    def _due(self) -> str:
        """user and assistant take turns."""
        self.turns += 1
        return "user" if self.turns % 2 else "assistant"

    def _insert(self) -> None:
        while self.audit[self.at:self.at + 1] == INSERT:
            self._say(self._due(), "")
            self.at += 1

    def add(self, role: str, text: str) -> None:
        self._insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit == REROLE:
            self._say(self._due(), text)
        elif edit == KEEP:
            if not role.startswith("s"):
                self._due()
            self._say(role, text)

    def result(self) -> dict:
        self._insert()
        return {**self.plan, "repaired_sha256": self.digest.hexdigest()}


_RESULT = f"{_PLAN}, repaired_sha256 string"
_RESULT_ARROW = pa.schema([(c.split()[0], pa.int64() if c.endswith(" long") else pa.string()) for c in _RESULT.split(", ")])


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the digest to every plan; the rows of its conversation follow it in order."""
    now = None
    for batch in batches:
        done = []
        for plan, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if plan is None:
                now.add(role, text)
                continue
            if now is not None:
                done.append(now.result())
            now = _Replay(plan)
        yield pa.RecordBatch.from_pylist(done, _RESULT_ARROW)
    if now is not None:
        yield pa.RecordBatch.from_pylist([now.result()], _RESULT_ARROW)


def repair_conversations(rows: DataFrame, present: Column | None = None) -> DataFrame:
    """One row per conversation: gaps, faults, cost and letters of the cheapest edits, digest of the result.

    rows: conv_id, turn, role and text; other columns are ignored. A null role
    or text counts as one space, a null conv_id as a conversation of its own.
    Rows sort by turn, null first; equal turns by digests of role and text.
    Conversations without a row where `present` holds are reported as empty. An
    empty table gives an empty result.

    Columns: conv_id; gaps, the number of turns missing between the first and
    the last; blank, duplicate and truncated rows, each by its first fault;
    illegal, neighbours that do not take turns; cost; audit, a letter for each
    edit (K, R, D, I); repaired_sha256 of the repaired `role:text` lines.

    A conversation of any length is read row by row. Only a byte and an edit
    letter of each of its rows are held at once, never their texts.
    """
    bounded_text_batches(rows.sparkSession)
    work = Workspace(rows.sparkSession, "conversations")
    rows = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                       *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
                       (F.lit(True) if present is None else F.coalesce(present, F.lit(False))).alias("present"))
    plans = work.save(_diagnosed(rows).mapInArrow(_plan, _PLAN), "plans")
    text = F.lit(None).cast("string")
    script = plans.select("conv_id", F.struct(*plans.columns).alias("plan"), F.lit(None).cast("long").alias("turn"),
                          text.alias("role"), text.alias("text"))
    said = rows.filter("present").select("conv_id", F.lit(None).cast(script.schema["plan"].dataType).alias("plan"), "turn",
                                         "role", "text")
    lines = script.unionByName(said).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("plan").isNull(), "turn", F.sha2("role", 256), F.sha2("text", 256))
    return work.finish(lines.select("plan", "role", "text").mapInArrow(_replay, _RESULT))
