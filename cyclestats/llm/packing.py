"""Packs tokenised documents into fixed windows, online, by the sum-of-squares rule.

Every task packs the documents of its own input partition as they stream by, so nothing is
shuffled. A level array holds how many windows are filled to each level; a document goes to the
level that keeps the sum of the squared counts smallest, which leaves few windows part-filled.
Windows still open when the partition ends are joined by cutting documents, so that each task
pads at most one window.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)
#: White space that is matched as a whole: the splitting pattern can't look back over a million.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
_CACHED_WORDS = 100_000


class _WordIds(dict):
    """Token ids of a word with the space before it, as little-endian 32-bit values."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self._encode = encoding.encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        ids = self[word] = _as_bytes(self._encode(" " + word))
        return ids


def _as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class Tokenizer:
    """Byte-level BPE by a tokenizer's JSON file, remembering the ids of words."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        chars = _byte_chars()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {
            bytes(chars[c] for c in token): i
            for token, i in spec["model"]["vocab"].items()
            if token not in special
        }
        self._encoding = tiktoken.Encoding(
            os.path.basename(file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special
        )
        self._special = {token: _as_bytes([i]) for token, i in special.items()}
        self._specials = re.compile(f"({'|'.join(map(re.escape, special)) or '(?!)'})")
        self._words = _WordIds(self._encoding)

    def encode(self, text: str) -> bytes:
        """Ids of the text, four little-endian bytes each."""
        if any(token in text for token in self._special):
            parts = self._specials.split(text)
            return b"".join([self._special[x] if i % 2 else self._encode(x) for i, x in enumerate(parts)])
        return self._encode(text)

    def forget_words(self) -> None:
        self._words.clear()

    def _encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        # A space belongs to the word after it, unless white space or the end follows.
        if any(not w or w[0].isspace() for w in words):
            return self._encode_spaced(text)
        ids = self._words
        return self._encode_spaced(first) + b"".join([ids[w] for w in words])

    def _encode_spaced(self, text: str) -> bytes:
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text):
            # The last character belongs to what follows.
            end = space.end() - (space.end() < len(text))
            ids += self._encoding.encode_ordinary(text[at : space.start()])
            ids += self._encoding._encode_single_piece(text[space.start() : end])
            at = end
        return _as_bytes(ids + self._encoding.encode_ordinary(text[at:]))


def _byte_chars() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones stand for
    themselves, the others follow from code point 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer(file)


class Packer:
    """Places pieces of documents into windows; complete windows come out as lists of pieces."""

    def __init__(self, window: int):
        self._window = window
        self._counts = np.zeros(window + 1, np.int64)
        self._open: list[list[list[tuple]]] = [[] for _ in range(window)]
        self._sizes = np.arange(window)

    def add(self, piece: tuple, length: int) -> list[tuple] | None:
        """Places a piece shorter than a window; returns the window that it completes, if any."""
        counts, sizes = self._counts, self._sizes
        levels = self._window - length + 1
        # How the sum of squares changes if a window moves from each level up by this length.
        change = 2 * (counts[length : length + levels] - counts[:levels]) + 2
        change[0] = 2 * counts[length] + 1  # a new window leaves no level
        change[-1] = 1 - 2 * counts[levels - 1]  # a complete window enters none
        usable = (counts[:levels] > 0) | (sizes[:levels] == 0)
        change = np.where(usable, change, np.iinfo(np.int64).max)
        level = levels - 1 - int(np.argmin(change[::-1]))
        pieces = self._open[level].pop() if level else []
        counts[level] -= level > 0
        pieces.append((piece, length))
        if level + length == self._window:
            return pieces
        counts[level + length] += 1
        self._open[level + length].append(pieces)
        return None

    def close(self) -> Iterator[list[tuple]]:
        """The windows left, refilled by cutting pieces so that only the last has room."""
        room, window = self._window, []
        for level in reversed(self._open):
            for pieces in level:
                for (doc, start), length in pieces:
                    while length:
                        take = min(room, length)
                        window.append(((doc, start), take))
                        start, length, room = start + take, length - take, room - take
                        if not room:
                            yield window
                            room, window = self._window, []
        if window:
            yield window


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int = 1024, end_id: int = 0
) -> DataFrame:
    """Packs every document's token ids, followed by `end_id`, into windows of `window` tokens.

    `docs` needs doc_id and text; other columns are ignored. A null or empty text is a document
    of the end id alone; repeated rows are packed once each. Returns one row per piece:
    where it starts in its document, its length and ids (little-endian 32-bit), the document's
    number of tokens, and the piece's sequence and offset there. An empty table gives no rows.
    `tokenizer_file` is a path that every executor can open.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = _tokenizer(tokenizer_file), Packer(window)
        end = _as_bytes([end_id])
        next_id = TaskContext.get().partitionId() << 33
        pending: dict[int, tuple[int | None, bytes]] = {}  # documents with a piece not yet out
        serial = 0

        def rows(windows: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal next_id
            out = []
            for pieces in windows:
                offset = 0
                for (key, start), length in pieces:
                    doc_id, ids, skipped = pending[key]
                    a = 4 * (start - skipped)
                    n = skipped + len(ids) // 4
                    out.append((doc_id, start, length, ids[a : a + 4 * length], n, next_id, offset))
                    offset += length
                    if start + length == n:
                        done.append(key)
                next_id += 1
            columns = zip(*out, strict=True) if out else [[]] * 7
            types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        done: list[int] = []
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                some, full = batch.slice(part, 256), []
                for doc_id, text in zip(some[0].to_pylist(), some[1].to_pylist(), strict=True):
                    ids = tokenizer.encode(text or "") + end
                    n = len(ids) // 4
                    whole = n - n % window
                    pending[serial] = (doc_id, ids, 0)
                    full += [[((serial, start), window)] for start in range(0, whole, window)]
                    if n > whole and (complete := packer.add((serial, whole), n - whole)):
                        full.append(complete)
                    serial += 1
                yield rows(full)
                for key in done:
                    pending.pop(key, None)
                done.clear()
                for key in range(serial - some.num_rows, serial):
                    if key in pending:  # of a waiting document only its last piece is still needed
                        doc_id, ids, _ = pending[key]
                        n = len(ids) // 4
                        whole = n - n % window
                        pending[key] = (doc_id, ids[4 * whole :], whole)
        last = list(packer.close())
        if last:
            yield rows(last)
        tokenizer.forget_words()  # the process goes on to other tasks

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pack, PIECES
    )
