"""SentencePiece encoding and decoding of whole texts with a streaming Viterbi search.

Every boundary in a text keeps one backpointer: the last piece of the best
segmentation that ends there. For a vocabulary built by merges the best one is
what its merges produce, and a piece continues it exactly when the two
neighbours would stay apart if merged on their own. So the search gives the ids
of the public library without its merge queue. Only boundaries within the
longest piece can still be continued; once all their backpointer paths meet in
one boundary, the ids before it are final and leave the window.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityflow.llm.workers import worker_state
from cityflow.llm.workspace import bounded_text_batches

SPACE = "▁"
MEMO_WORDS = 400_000
MEMO_CHARS = 40
_ALONE = -1  # a character that no piece has: it becomes its UTF-8 bytes
_BEFORE = "\uffff"  # stands before a text; no piece has it


class PieceCodec:
    """Encoder and decoder for one merge-built SentencePiece vocabulary with byte fallback."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        everything = range(model.get_piece_size())
        normal = [i for i in everything if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.text = {i: model.id_to_piece(i) for i in normal}
        self.ids = {piece: i for i, piece in self.text.items()}
        self.order = {i: -model.get_score(i) for i in normal}  # merges happen in this order
        self.longest = max(map(len, self.ids))
        # Lengths of the pieces that end in the same three characters, longest first: few others need a lookup.
        tails: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 2:
                tails.setdefault(piece[-3:], {1, 2}).add(len(piece))
        self.lengths = {tail: tuple(sorted(found, reverse=True)) for tail, found in tails.items()}
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in everything if model.is_byte(i)}
        raw = [b""] * len(everything)
        for i, piece in self.text.items():
            raw[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            raw[i] = bytes([byte])
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_size = np.array([len(r) for r in raw], np.int32)
        self.raw_start = np.cumsum(self.raw_size, dtype=np.int32) - self.raw_size
        self.width = [len(self.text.get(i, SPACE)) for i in everything] + [1]  # the last is for _ALONE
        # No piece crosses from a word into the space before the next, or holds a line end: words stand alone.
        joined = any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in self.ids)
        self.words = (lambda text: [text]) if joined else re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+").findall
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.memo: dict[str, bytes] = {}

    def _halves(self, piece: int) -> tuple[int, int] | None:
        """The two pieces whose merge makes this one; None for a single character."""
        if piece not in self.halves:
            parts = [self.ids.get(c) for c in self.text[piece]]
            last = None
            while len(parts) > 1 and None not in parts:
                merged = [self.ids.get(self.text[a] + self.text[b]) for a, b in zip(parts, parts[1:])]
                best = min((self.order[m], at) for at, m in enumerate(merged) if m is not None)[1] \
                    if any(m is not None for m in merged) else None
                if best is None:
                    break
                last = (parts[best], parts[best + 1])
                parts[best:best + 2] = [merged[best]]
            self.halves[piece] = last if parts == [piece] else None
        return self.halves[piece]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces together gives these two pieces again.

        Undoes merges from the latest to the earliest on either side of the
        seam; a merge across it that would have come earlier joins them.
        """
        known = self.apart.get((left, right))
        if known is not None:
            return known
        a, b, order = left, right, self.order
        limit, equal_counts = float("inf"), False
        while True:
            across = self.ids.get(self.text[a] + self.text[b])
            if across is not None and (order[across] < limit or equal_counts and order[across] == limit):
                result = False
                break
            halves_a, halves_b = self._halves(a), self._halves(b)
            if halves_a is None and halves_b is None:
                result = True
                break
            # Of two equal merges the left one happens first, so the right one is undone first.
            if halves_b is None or (halves_a is not None and order[a] > order[b]):
                limit, equal_counts, a = order[a], False, halves_a[1]
            else:
                limit, equal_counts, b = order[b], True, halves_b[0]
        self.apart[(left, right)] = result
        return result

    def stream(self, text: str, last: list[int] | None = None) -> Iterator[int]:
        """Ids of a text in which spaces are already marked, given out as soon as they are final.

        last: the last piece by boundary (from 0 on) as far as it is known from a text that begins alike; the list
        is continued up to the end of the first window.
        """
        find, lengths, apart, longest = self.ids.get, self.lengths.get, self.apart.get, self.longest
        last, base, size = last or [_ALONE], 0, 4 * longest
        while True:
            window = text[base:base + size]
            padded = _BEFORE * longest + window
            for end in range(longest + len(last), len(padded) + 1):
                for length in lengths(padded[end - 3:end], (2, 1)):
                    piece = find(padded[end - length:end])
                    if piece is not None:
                        before = last[-length]
                        if before == _ALONE:
                            break
                        known = apart((before, piece))
                        if known or known is None and self.stay_apart(before, piece):
                            break
                else:
                    piece = _ALONE
                last.append(piece)
            if base + len(window) == len(text):
                yield from self._path(window, last, len(window))
                return
            alive = set(range(len(window) - longest + 1, len(window) + 1))
            while len(alive) > 1:
                latest = max(alive)
                alive.remove(latest)
                alive.add(max(latest - self.width[last[latest]], 0))
            met = alive.pop()
            yield from self._path(window, last, met)
            last, base, size = last[met:], base + met, 4 * longest if met else size + 4 * longest

    def _path(self, window: str, last: list[int], end: int) -> list[int]:
        path: list[int] = []
        while end > 0:
            piece = last[end]
            path += [piece] if piece != _ALONE else [self.byte_ids[b] for b in reversed(window[end - 1].encode())]
            end -= self.width[piece]
        return path[::-1]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as 32-bit integers in machine order.

        Each short word is searched once, in sorted order: what the word before it begins with is known already.
        """
        memo = self.memo
        if len(memo) > MEMO_WORDS:
            memo.clear()
            self.apart.clear()
        split = [self.words(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        last, before = [_ALONE], ""
        for word in sorted({w for words in split for w in words if w not in memo and len(w) <= MEMO_CHARS}):
            shared, most = 0, min(len(last) - 1, len(word))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1:]
            memo[word] = array("i", self.stream(word, last)).tobytes()
            before = word
        return [b"".join([memo[w] if w in memo else array("i", self.stream(w)).tobytes() for w in words])
                for words in split]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """Texts of many id sequences that lie one after the other; ends: 0 and the end of each."""
        sizes = self.raw_size[ids]
        stops = np.cumsum(sizes, dtype=np.int32)
        places = np.repeat(self.raw_start[ids] - (stops - sizes), sizes)
        places += np.arange(len(places), dtype=np.int32)
        raw = self.raw[places].tobytes()
        cuts = np.concatenate([np.zeros(1, np.int32), stops])[ends].tolist()
        return [raw[a:b].decode("utf-8", "replace")[1:] for a, b in zip(cuts, cuts[1:])]


def encode_texts(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """doc_id, ids and round_trip (whether decoding gives the text again) for every document.

    A null text has no ids and counts as empty. The only texts that do not come
    back are those that hold the vocabulary's space mark themselves.
    """
    bounded_text_batches(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_state(("piece codec", model_file), lambda: PieceCodec(model_file))
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                encoded = codec.encode(texts)
                ends = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
                flat = np.frombuffer(b"".join(encoded), np.int32)
                same = [decoded == t for decoded, t in zip(codec.decode(flat, ends), texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array(same)],
                    ["doc_id", "ids", "round_trip"])

    return docs.select("doc_id", F.col(text).cast("string")).mapInArrow(
        encode, docs.select("doc_id").schema.add("ids", T.ArrayType(T.IntegerType())).add("round_trip", "boolean"))


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id and text of rows (doc_id, ids); null ids give a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_state(("piece codec", model_file), lambda: PieceCodec(model_file))
        for batch in batches:
            lists = batch.column(1)
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])
            decoded = codec.decode(lists.flatten().to_numpy(zero_copy_only=False), ends)
            texts = [text if known else None for text, known in zip(decoded, lists.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, encoded.select("doc_id").schema.add("text", "string"))
