"""Groups spelling variants: words of the corpus that differ by one letter.

Words are indexed by bits: for every position and letter, one bit per word says whether the word
has that letter there. A word is compared with 64 others at a time by reading its letters from
left to right. One set holds the words that agree so far, others those that agreed but for one
error: a replaced letter, or an extra one, after which the index is read one position on.

An error lies in one part of a word, and the other parts stay as they are. So words are dealt out
by what stands around each of their parts, and only words that share that are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS, MIN_COUNT = 7, 2
#: A form must be this many times as frequent as the variant that points to it.
TIMES = 10
#: Letters in a part of a word, and bounds of the number of parts.
PART_LETTERS, PARTS = 3, (3, 8)
#: Different words that a task counts before it passes its counts on.
_COUNTED = 200_000
#: Rows indexed at a time, and words times blocks of 64 compared at a time.
_ROWS, _PAIRS = 100_000, 500_000
_LINKS = "word string, n_near long, form_n long, form string"


def _counts(batches: Iterator[pa.RecordBatch], letters: str, least: int) -> Iterator[pa.RecordBatch]:
    counted: Counter[str] = Counter()
    words = re.compile(f"[{letters}]{{{least},}}")

    def passed_on() -> pa.RecordBatch:
        batch = pa.record_batch([pa.array(list(counted), pa.string()), pa.array(list(counted.values()), pa.int64())],
                                names=["word", "n"])
        counted.clear()
        return batch

    for batch in batches:
        for text in batch.column(0):
            # Bytes have a lower case for A-Z alone.
            counted.update(words.findall((text.as_py() or "").encode().lower().decode()))
            if len(counted) >= _COUNTED:
                yield passed_on()
    if counted:
        yield passed_on()


def word_counts(docs: DataFrame, letters: str = LETTERS, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                text_col: str = "text") -> DataFrame:
    """(word, n) of the runs of ``letters`` in all texts, with A-Z in lower case.

    Shorter and rarer words are left out. Null and empty texts have no words.
    """
    words = docs.select(F.col(text_col)).mapInArrow(partial(_counts, letters=letters, least=min_letters), "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _part_ends(length: Column) -> tuple[Column, Column]:
    """Number of parts of a word of ``length`` letters, and the place where each ends."""
    parts = F.greatest(F.lit(PARTS[0]), F.least(F.lit(PARTS[1]), F.ceil(length / PART_LETTERS))).cast("int")
    return parts, F.transform(F.sequence(F.lit(0), parts), lambda k: F.floor(length * k / parts).cast("int"))


def _dealt(words: DataFrame) -> DataFrame:
    """One row per word, part and length of the shorter word of a pair: the word's own length or one less.

    ``surround`` is equal for two words that differ in that part alone.
    """
    size = F.char_length("word")
    rows = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("size")).where("size > 0")
    parts, ends = _part_ends(F.col("size"))
    rows = rows.select("*", ends.alias("ends"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    start, end = F.get("ends", F.col("part")), F.get("ends", F.col("part") + 1)
    behind = F.col("size") - end
    surround = F.xxhash64("size", "part", F.substring("word", F.lit(1), start),
                          F.substring("word", F.char_length("word") - behind + 1, behind))
    return rows.select("word", "n", "size", start.alias("start"), end.alias("end"), surround.alias("surround"))


def _letter_table(words: pa.Array, width: int) -> np.ndarray:
    """Letters of words as small numbers from 1, one row a word, filled up with 0."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    table = np.zeros((len(words), width), np.uint32)
    table[np.arange(width) < sizes[:, None]] = np.unique(codes, return_inverse=True)[1] + 1
    return table


def one_error_pairs(letters: np.ndarray, size: int, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of words of ``size`` letters, and rows of their group with one letter replaced or one more.

    ``letters`` holds words of ``size`` letters or one more, filled up with 0; ``group`` is sorted.
    """
    rows = np.arange(len(letters))
    blocks, bit = -(-len(letters) // 64), np.uint64(1) << (rows % 64).astype(np.uint64)
    longer = letters[:, size] > 0
    longer_bits = np.bitwise_or.reduceat(np.where(longer, bit, 0).astype(np.uint64), np.arange(0, len(rows), 64))
    first = np.searchsorted(group, group, "left")
    last = np.searchsorted(group, group, "right")
    asked = np.flatnonzero(~longer & (last - first > 1))
    spans = (last[asked] - 1) // 64 - first[asked] // 64 + 1
    index: dict[int, np.ndarray] = {}

    def held(place: int) -> np.ndarray:
        """One set of words for each letter at a place, 64 words a number."""
        if place not in index:
            sets = np.zeros((int(letters.max()) + 1) * blocks, np.uint64)
            np.bitwise_or.at(sets, letters[:, place].astype(np.int64) * blocks + rows // 64, bit)
            index[place] = sets
            if len(sets) * len(index) > 16 * _PAIRS:
                for old in [p for p in index if p < place - 1]:
                    del index[old]
        return index[place]

    cuts = np.searchsorted(np.cumsum(spans), np.arange(0, spans.sum(), _PAIRS), "left") if len(asked) else []
    for start, stop in zip(cuts, [*cuts[1:], len(asked)]):
        span = spans[start:stop]
        word = np.repeat(asked[start:stop], span)
        block = np.arange(len(word)) - np.repeat(np.cumsum(span) - span, span) + first[word] // 64
        inside = _ones(last[word] - block * 64) & ~_ones(first[word] - block * 64)
        equal, replaced, extra = inside, np.zeros_like(inside), np.zeros_like(inside)
        for place in range(size):
            at = letters[word, place].astype(np.int64) * blocks + block
            here = held(place)[at]
            extra = (extra | equal) & held(place + 1)[at]
            replaced = (replaced & here) | (equal & ~here)
            equal = equal & here
            if place % 3 == 2:
                alive = np.flatnonzero(equal | replaced | extra)
                if 2 * len(alive) < len(word):
                    word, block, equal, replaced, extra = (x[alive] for x in (word, block, equal, replaced, extra))
        found = (replaced & ~longer_bits[block]) | ((extra | equal) & longer_bits[block])
        some = np.flatnonzero(found)
        pair, place = np.nonzero(np.unpackbits(found[some].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        yield word[some][pair], block[some][pair] * 64 + place


def _ones(count: np.ndarray) -> np.ndarray:
    """Numbers whose lowest ``count`` bits are set, for counts below 0 and above 64 too."""
    count = np.clip(count, 0, 64).astype(np.uint64)
    return np.where(count == 64, ~np.uint64(0), (np.uint64(1) << (count % np.uint64(64))) - np.uint64(1))


def _near(rows: pa.Table) -> pa.RecordBatch:
    """Number of near words of each row's word, and the most frequent of them. Each pair is told in one part only."""
    size, word = rows["size"][0].as_py(), rows["word"].combine_chunks()
    start, end, n = (rows[c].to_numpy() for c in ("start", "end", "n"))
    letters = _letter_table(word, size + 1)
    ones, others = [], []
    for one, other in one_error_pairs(letters, size, rows["surround"].to_numpy()):
        # Words may differ in several ways, as "aab" from "aaab"; the first difference counts.
        place = np.minimum((letters[one] != letters[other]).argmax(axis=1), size - 1)
        told = (start[one] <= place) & (place < end[one])
        one, other = one[told], other[told]
        # Words of one length both ask for each other; a longer word doesn't ask.
        longer = letters[other, size] > 0
        ones += [one, other[longer]]
        others += [other, one[longer]]
    one, other = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (ones, others))
    rank = np.asarray(pc.rank(word, tiebreaker="dense")).astype(np.int64)
    order = np.lexsort((rank[other], -n[other], one))
    one, other = one[order], other[order]
    first = np.flatnonzero(np.diff(one, prepend=-1))
    return pa.record_batch([word.take(pa.array(one[first])), pa.array(np.diff(np.append(first, len(one))), pa.int64()),
                            pa.array(n[other[first]], pa.int64()), word.take(pa.array(other[first]))],
                           names=["word", "n_near", "form_n", "form"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each group; rows come sorted by size and group, and no group is torn apart."""
    held: list[pa.RecordBatch] = []

    def compared(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        sizes = rows["size"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
        yield from (_near(rows.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]) if b > a)

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= _ROWS:
            rows = pa.Table.from_batches(held)
            group = rows["surround"].to_numpy()
            whole = int(np.flatnonzero(group != group[-1])[-1]) + 1 if (group != group[-1]).any() else 0
            yield from compared(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
    if held:
        yield from compared(pa.Table.from_batches(held))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form): near words of each word of (word, n), and the most frequent of them.

    Words are near if they differ by one letter that is added, left out or replaced. Among equally
    frequent ones the first in code-point order is told. Words without near words are left out.
    """
    dealt = _dealt(words).repartition("surround").sortWithinPartitions("size", "surround")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (dealt.mapInArrow(_compare, _LINKS).groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form"))


def spelling_variants(spark: SparkSession, words: DataFrame, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of (word, n).

    ``form`` is the most frequent near word if it is at least ``times`` as frequent, else null;
    ``root`` is the last of the forms that follow from it, or the word itself. Words must be
    distinct and not null. An empty table gives no rows.
    """
    if times < 2:
        raise ValueError("forms must be more frequent than their variants")
    words = materialize(spark, words.select("word", "n"), "words")
    known = F.col("form_n") >= times * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", F.when(known, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(known, F.col("form_n")).alias("form_n"))
    found = materialize(spark, found, "variants")
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each form is so many times as frequent, which bounds the steps to a root. Every join doubles the steps taken.
    most, steps = words.agg(F.max("n")).first()[0] or 1, 1
    while times ** (steps + 1) <= most:
        later = roots.select(F.col("word").alias("root"), F.col("root").alias("later"))
        roots = materialize(spark, roots.join(later, "root", "left").select("word", F.coalesce("later", "root").alias("root")), "roots")
        steps *= 2
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
