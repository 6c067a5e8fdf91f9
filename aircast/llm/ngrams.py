"""Hashed character n-grams of texts, computed with numpy over blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_CHARS = 1_000_000
_STEP = np.uint32(0x01000193)
_MIX = np.uint32(0x85EBCA6B)


def hashed_ngrams(text: str, n: int, bits: int, lower: bool = True) -> Iterator[np.ndarray]:
    """Buckets from 0 to 2**bits - 1 of every character n-gram of ``text``, in order.

    A space is put before and after the text, so words at its ends look like words inside
    it. Long texts come in several arrays; together they hold each n-gram once. Texts too
    short for one n-gram give nothing.
    """
    text = f" {text.lower() if lower else text} "
    for start in range(0, len(text) - n + 1, BLOCK_CHARS):
        part = text[start:start + BLOCK_CHARS + n - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        count = len(codes) - n + 1
        mixed = codes[:count].copy()
        for k in range(1, n):
            mixed *= _STEP
            mixed ^= codes[k:k + count]
        mixed ^= mixed >> np.uint32(15)
        mixed *= _MIX
        yield mixed >> np.uint32(32 - bits)
