"""Byte-pair encoding by a walk over the trie of distinct words, and decoding.

Every prefix of a word has one encoding, and that ends in one token. So it is enough to know
the last token of each prefix: the encoding of a word is read off backwards. Prefixes that
words share are nodes of a trie, and each node's last token is found once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.llm.encoding import SegmentEncoder, default_tokenizer

#: The split of byte-level tokenizers: contractions, then runs of letters, digits, other signs and white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_REMEMBERED_PAIRS = 500_000
#: Rows whose results a task holds at once.
_ROWS = 1000
#: Stands before the first token of a word.
_START = -1


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if it shows, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TrieBPE:
    """Vocabulary and merges of a byte-level ``tokenizers`` file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, model = byte_letters(), content["model"]
        self.tokens = {number: bytes(letters[c] for c in token) for token, number in model["vocab"].items()}
        self._number = {token: number for number, token in self.tokens.items()}
        self._longest = max(map(len, self._number))
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self._merges = {(model["vocab"][a], model["vocab"][b]): (rank, model["vocab"][a + b])
                        for rank, (a, b) in enumerate(pairs)}
        self._added = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.tokens |= {number: text.encode() for text, number in self._added.items()}
        self._split = regex.compile("|".join(map(regex.escape, self._added)) or r"(?!)")
        self._packed = {number: number.to_bytes(4, "little") for number in self.tokens}
        self._follows: dict[int, bool] = {}

    def _merged(self, text: bytes) -> list[int]:
        """Encoding of a short text by the merges themselves, lowest rank first."""
        ids = [self._number[text[i:i + 1]] for i in range(len(text))]
        while len(ids) > 1:
            rank, at = min((self._merges.get(pair, (len(self._merges), 0))[0], i) for i, pair in enumerate(zip(ids, ids[1:])))
            if rank == len(self._merges):
                break
            ids[at:at + 2] = [self._merges[ids[at], ids[at + 1]][1]]
        return ids

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether the merges leave these neighbours as they are (``_START``: the start of a word)."""
        if len(self._follows) > _REMEMBERED_PAIRS:
            self._follows.clear()
        pair = [token] if before == _START else [before, token]
        known = self._follows[before << 32 | token] = self._merged(b"".join(self.tokens[t] for t in pair)) == pair
        return known

    def encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of each word. In sorted order the words are a depth-first walk of their trie.

        ``last`` holds the last token of every prefix on the way to the current node; going to
        the next word keeps those of the prefix that both share.
        """
        encoded, number, follows, tokens, packed = {}, self._number.get, self._follows, self.tokens, self._packed
        last = [_START]
        path = b""
        for word in sorted(words):
            shared, most = 0, min(len(path), len(word))
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - self._longest), end):
                    token = number(word[start:end])
                    if token is not None:
                        fits = follows.get(last[start] << 32 | token)
                        if self._may_follow(last[start], token) if fits is None else fits:
                            last.append(token)
                            break
            path, ids, end = word, [], len(word)
            while end:
                ids.append(packed[last[end]])
                end -= len(tokens[last[end]])
            ids.reverse()
            encoded[word] = b"".join(ids)
        return encoded

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of texts that stand alone."""
        split = []
        for text in texts:
            parts: list[bytes | int] = []
            at = 0
            for found in self._split.finditer(text):
                parts += [w.encode() for w in WORDS.findall(text[at:found.start()])]
                parts.append(self._added[found.group()])
                at = found.end()
            parts += [w.encode() for w in WORDS.findall(text[at:])]
            split.append(parts)
        ids = self.encode_words({w for parts in split for w in parts if isinstance(w, bytes)})
        return (b"".join(ids[p] if isinstance(p, bytes) else p.to_bytes(4, "little") for p in parts) for parts in split)

    def decode(self, ids: bytes) -> str:
        """Text of little-endian unsigned 32-bit ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_MODELS: dict[str, tuple[TrieBPE, SegmentEncoder]] = {}


def model(path: str) -> tuple[TrieBPE, SegmentEncoder]:
    """The model of a file and its encoder, shared by the tasks of one Python worker."""
    if path not in _MODELS:
        _MODELS[path] = (bpe := TrieBPE(path)), SegmentEncoder(bpe)
    return _MODELS[path]


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(first, _ROWS) for first in range(0, batch.num_rows, _ROWS))


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in _small(batches):
        ids = model(path)[1].encode_all(text.as_py() or "" for text in batch.column(1))
        yield pa.record_batch([batch.column(0), pa.array(ids, pa.large_binary()).cast(pa.binary())], names=["id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in _small(batches):
        texts = [None if ids.as_py() is None else model(path)[0].decode(ids.as_py()) for ids in batch.column(1)]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["id", "ids", "text"])


def encode(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) of every row: token ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. Rows are independent, so repeated ones and null document
    ids pass through.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(partial(_encoded, path=tokenizer or default_tokenizer()), f"id {kind}, ids binary")


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(id, ids, text) of every row of (id, ids); null ids give a null text."""
    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "ids").mapInArrow(partial(_decoded, path=tokenizer or default_tokenizer()),
                                                  f"id {kind}, ids binary, text string")
