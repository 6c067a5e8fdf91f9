"""Exact, fast token ids of whole texts for byte-level tokenizers.

A byte-level tokenizer splits a text into words before it merges bytes, and a single space
between two other characters always starts a new word. Cutting there leaves segments that
encode independently, so each distinct segment is encoded once and its ids are reused
wherever it recurs. The ids equal those of encoding the text in one call.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np

_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
_CLOSING = ".,;:!?\"')]}|*%$#&"
CACHE_SEGMENTS = 600_000
BATCH_CHARS = 2_000_000
_JOINED = 5_000
#: Stands in for a text's first segment, which no space precedes, while the others are looked up.
_SAMPLE = "a"


def default_tokenizer() -> str:
    """Path of the tokenizer file used when a caller names none."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class SegmentEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, each distinct segment once.

    ``encode`` gives the ids of texts that stand alone. Beyond ``CACHE_SEGMENTS`` entries the
    cache keeps its older half, where the frequent segments are, so memory stays bounded
    whatever the vocabulary of the corpus.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self._encode = encode
        self.largest_id: int = getattr(encode, "largest_id", 2**32 - 1)
        self._later: dict[str, bytes | None] = {}
        self._first: dict[str, bytes] = {}

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text in order, as bytes."""
        held, chars = [], 0
        for text in texts:
            held.append(text)
            chars += len(text)
            if chars >= BATCH_CHARS:
                yield from self._encode_batch(held)
                held, chars = [], 0
        yield from self._encode_batch(held)

    def _encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        split = [text.split(" ") for text in texts]
        openings = [segments[0] for segments in split]
        for segments in split:
            segments[0] = _SAMPLE
        self._learn(set().union(*split).difference(self._later))
        known = self._later.__getitem__
        for text, opening, segments in zip(texts, openings, split):
            ids = list(map(known, segments))
            if None in ids or not opening or opening[-1].isspace():
                yield self._irregular(text)
            else:
                ids[0] = self._opening(opening)
                yield b"".join(ids)
        if len(self._later) > CACHE_SEGMENTS:
            self._later = dict(islice(self._later.items(), CACHE_SEGMENTS // 2))
        if len(self._first) > CACHE_SEGMENTS // 8:
            self._first.clear()

    def _opening(self, segment: str) -> bytes:
        """Ids of a segment that no space precedes."""
        known = self._first.get(segment)
        if known is None:
            known = self._first[segment] = next(iter(self._encode([segment])))
        return known

    def _irregular(self, text: str) -> bytes:
        """Texts with runs of white space: cut only at single spaces between other characters."""
        first, *rest = _SAFE_CUT.split(text)
        new = [s for s in rest if self._later.get(s) is None]
        ids = dict(zip(new, self._encode([" " + s for s in new])))
        return self._opening(first) + b"".join(ids[s] if s in ids else self._later[s] for s in rest)

    def _learn(self, segments: set[str]) -> None:
        """Cache the ids of segments that follow a space.

        An empty segment, or one with white space at an end, is part of a run that can't be
        cut there, and is marked None. Closing punctuation after a letter is a word of its
        own, so what stands before it is looked up by itself.
        """
        later, parts = self._later, []
        stems = set(filter(str.isalpha, segments))
        for segment in segments - stems:
            if not segment or segment[0].isspace() or segment[-1].isspace():
                later[segment] = None
                continue
            stem = segment.rstrip(_CLOSING)
            if stem and stem != segment and stem[-1].isalpha():
                parts.append((segment, stem))
                if stem not in later:
                    stems.add(stem)
            else:
                stems.add(segment)
        new = list(stems)
        later.update(zip(new, self._encode([" " + s for s in new])))
        for segment, stem in parts:
            later[segment] = later[stem] + self._opening(segment[len(stem):])


class LibraryEncoding:
    """Encodes texts with a ``tokenizers`` file: added tokens are found, none are put in."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self.largest_id = max(vocabulary.values())
        self._spaced = np.zeros(self.largest_id + 1, dtype=bool)
        for token, number in vocabulary.items():
            self._spaced[number] = token.startswith("Ġ")
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, as bytes."""
        for first in range(0, len(texts), _JOINED):
            yield from self._together(texts[first:first + _JOINED])

    def _together(self, texts: list[str]) -> Iterator[bytes]:
        """Texts with one space, at their start, go through the library as one text.

        Only a token that starts such a text starts with a space, which shows where to cut.
        Texts that hold any other one are halved until it is alone.
        """
        whole = "".join(texts)
        if whole.count(" ") == len(texts) and all(t[:1] == " " for t in texts) and not any(a in whole for a in self._added):
            ids = np.array(self._ids(whole), dtype="<u4")
            starts = (np.flatnonzero(self._spaced[ids]) * 4).tolist()
            raw = ids.tobytes()
            yield from map(raw.__getitem__, map(slice, starts, [*starts[1:], len(raw)]))
        elif len(texts) == 1:
            yield np.array(self._ids(whole), dtype="<u4").tobytes()
        else:
            half = len(texts) // 2
            yield from self._together(texts[:half])
            yield from self._together(texts[half:])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


_ENCODERS: dict[str, SegmentEncoder] = {}


def library_encoder(path: str) -> SegmentEncoder:
    """The encoder of a tokenizer file, shared by the tasks of one Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = SegmentEncoder(LibraryEncoding(path))
    return _ENCODERS[path]
