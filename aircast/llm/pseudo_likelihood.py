"""Scores documents by masked pseudo-likelihood.

A small network sees the words on both sides of a hidden word and predicts it. The sum of the
log-probabilities of all words, each hidden in turn, says how well a text reads. The network
is trained with numpy on all documents: every task improves the current weights on its own
rows, and the mean over tasks, weighted by words seen, is the next network.

The network tells the most frequent words apart and takes all others as one. Such a word's
probability is that of being one of them times its share of their occurrences. The counts for
that grow with the documents, so they stay in a table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import filterfalse, repeat
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.session import materialize

#: Classes of words times words in a class. Word 0 stands for all words outside the vocabulary, word 1 for the ends of a text.
CLASSES, MEMBERS = 48, 48
VOCABULARY, UNKNOWN, END = CLASSES * MEMBERS, 0, 1
SIDE, WIDTH = 2, 24
#: Every word is hidden for training in one of the rounds.
ROUNDS, STEP_WORDS, FEW_WORDS = 2, 8192, 20
#: Words scored at a time, few enough for a processor's cache.
_BLOCK = 8192
#: Different words that a task counts before it passes its counts on.
_COUNTED = 200_000
#: Rows whose words a task holds at once.
_ROWS = 1000


@dataclass
class WindowNetwork:
    """Weights of the network; a word's probability is that of its class times that within the class."""

    words: np.ndarray     # (2 * SIDE, VOCABULARY, WIDTH): what a word at each place near the hidden one says
    classes: np.ndarray   # (WIDTH + 1, CLASSES)
    members: np.ndarray   # (CLASSES, WIDTH + 1, MEMBERS)

    @classmethod
    def start(cls, occurrences: np.ndarray, seed: int = 0) -> WindowNetwork:
        """A network that knows how often each word occurs, and nothing yet of its neighbours."""
        random = np.random.default_rng(seed)
        often = np.log(np.maximum(occurrences.reshape(CLASSES, MEMBERS), 0.01))
        classes, members = np.zeros((WIDTH + 1, CLASSES), np.float32), np.zeros((CLASSES, WIDTH + 1, MEMBERS), np.float32)
        classes[-1], members[:, -1] = np.logaddexp.reduce(often, axis=1), often
        classes[-1] -= classes[-1].max()
        members[:, -1] -= members[:, -1].max(axis=1, keepdims=True)
        return cls((random.standard_normal((2 * SIDE, VOCABULARY, WIDTH)) * 0.1).astype(np.float32), classes, members)

    def parts(self) -> tuple[np.ndarray, ...]:
        return self.words, self.classes, self.members

    def hidden(self, around: np.ndarray) -> np.ndarray:
        """One column of state for each column of neighbours, with a constant 1 below it."""
        total = self.words[0].take(around[0], axis=0)
        for words, near in zip(self.words[1:], around[1:]):
            total += words.take(near, axis=0)
        state = np.ones((WIDTH + 1, len(total)), np.float32)
        np.tanh(total.T, out=state[:WIDTH])
        return state

    def log_probabilities(self, around: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each word, given its neighbours."""
        order = np.argsort(words, kind="stable")
        state, chosen = self.hidden(around[:, order]), words[order]
        found = _log_share(self.classes.T @ state, chosen // MEMBERS)
        for group, rows in _class_runs(chosen):
            found[rows] += _log_share(self.members[group].T @ state[:, rows], chosen[rows] % MEMBERS)
        result = np.empty_like(found)
        result[order] = found
        return result

    def learn(self, around: np.ndarray, words: np.ndarray) -> None:
        """One gradient step on hidden words and their neighbours."""
        order = np.argsort(words, kind="stable")
        around, words = around[:, order], words[order]
        state = self.hidden(around)
        error = _error(self.classes.T @ state, words // MEMBERS)
        back = self.classes @ error
        self.classes -= _rate(len(words)) * (state @ error.T)
        for group, rows in _class_runs(words):
            error = _error(self.members[group].T @ state[:, rows], words[rows] % MEMBERS)
            back[:, rows] += self.members[group] @ error
            self.members[group] -= _rate(rows.stop - rows.start) * (state[:, rows] @ error.T)
        back *= 1 - state * state
        steps = np.ascontiguousarray(back[:WIDTH].T)
        for table, near in zip(self.words, around):
            by_word = np.argsort(near, kind="stable")
            near = near[by_word]
            first = np.flatnonzero(np.concatenate([[True], near[1:] != near[:-1]]))
            times = np.diff(first, append=len(near))
            table[near[first]] -= _rate(times)[:, None] * np.add.reduceat(steps.take(by_word, axis=0), first)


def _rate(times: int | np.ndarray) -> np.float32 | np.ndarray:
    """What a weight moves by per unit of its slope summed over ``times`` words: nearly the mean where they are many, little where few."""
    return np.float32(1) / (times + np.float32(FEW_WORDS))


def _error(odds: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Softmax of each column less 1 in its chosen row, in place."""
    odds -= odds.max(axis=0)
    np.exp(odds, out=odds)
    odds /= odds.sum(axis=0)
    odds[chosen, np.arange(len(chosen))] -= 1
    return odds


def _log_share(odds: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log-softmax of each column's chosen row."""
    odds -= odds.max(axis=0)
    picked = odds[chosen, np.arange(len(chosen))]
    return picked - np.log(np.exp(odds, out=odds).sum(axis=0))


def _class_runs(words: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Classes of sorted words and the rows of each."""
    bounds = np.searchsorted(words, np.arange(CLASSES + 1) * MEMBERS)
    return ((k, slice(a, b)) for k, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())) if b > a)


def _words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counted: Counter[str] = Counter()

    def passed_on() -> pa.RecordBatch:
        batch = pa.record_batch([pa.array(list(counted), pa.string()), pa.array(list(counted.values()), pa.int64())],
                                names=["word", "n"])
        counted.clear()
        return batch

    for batch in batches:
        for text in batch.column(0):
            counted.update(_words(text.as_py()))
            if len(counted) >= _COUNTED:
                yield passed_on()
    if counted:
        yield passed_on()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) of every word of all documents, in lower case."""
    words = docs.select(text_col).mapInArrow(_counts, "word string, n long")
    return materialize(docs.sparkSession, words.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def vocabulary(counts: DataFrame) -> tuple[dict[str, int], np.ndarray]:
    """Numbers of the most frequent words, and the occurrences of each number; those of UNKNOWN are of all other words together."""
    most = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY - 2).collect()
    total = counts.agg(F.sum("n")).first()[0] or 0
    occurrences = np.zeros(VOCABULARY, np.int64)
    occurrences[2:2 + len(most)] = [row["n"] for row in most]
    occurrences[UNKNOWN] = total - occurrences.sum()
    return {row["word"]: k for k, row in enumerate(most, start=2)}, occurrences


def _number(batches: Iterator[pa.RecordBatch], known: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """Each text as the numbers of its words, and its distinct words outside the vocabulary with their occurrences."""
    for batch in (whole.slice(first, _ROWS) for whole in batches for first in range(0, whole.num_rows, _ROWS)):
        numbers, others, times, ends = [], [], [], [0]
        for text in batch.column(1):
            words = _words(text.as_py())
            numbers.append(np.fromiter(map(known.get, words, repeat(UNKNOWN)), np.int16, len(words)).tobytes())
            counted = Counter(filterfalse(known.__contains__, words))
            others.extend(counted)
            times.extend(counted.values())
            ends.append(len(others))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), part)
                 for part in (pa.array(others, pa.string()), pa.array(times, pa.int64()))]
        yield pa.record_batch([batch.column(0), pa.array(numbers, pa.binary()), *lists], names=["id", "numbers", "others", "times"])


def _hidden_in(turn: int, rounds: int, size: int) -> np.ndarray:
    """Places, in a text of ``size`` words, that a round hides. Each place has one round; no regular pattern, so that also texts with one show all their words."""
    mixed = np.arange(size, dtype=np.uint32) * np.uint32(0x9E3779B9) >> np.uint32(16)
    return np.flatnonzero(mixed % np.uint32(rounds) == turn)


def _windows(numbers: bytes, turn: int = 0, rounds: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours, by place, of the words of a text that a round hides, and those words. END marks lie around a text."""
    ends = np.full(SIDE, END, np.int16)
    marked = np.concatenate([ends, np.frombuffer(numbers, np.int16), ends])
    size = len(marked) - 2 * SIDE
    places = [marked[shift:shift + size] for shift in range(2 * SIDE + 1)]
    if rounds > 1:
        at = _hidden_in(turn, rounds, size)
        places = [place[at] for place in places]
    words = places.pop(SIDE)
    return np.stack(places), words


def _joined(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([around for around, _ in held], axis=1), np.concatenate([words for _, words in held])


def _train(batches: Iterator[pa.RecordBatch], start: WindowNetwork, turn: int, rounds: int) -> Iterator[pa.RecordBatch]:
    """The network after the words that a task hides in this round, weighted by their number."""
    network = WindowNetwork(*(part.copy() for part in start.parts()))
    seen, held, kept = 0, [], 0
    for batch in batches:
        for numbers in batch.column(0):
            held.append(_windows(numbers.as_py(), turn, rounds))
            kept += len(held[-1][1])
            if kept >= STEP_WORDS:
                around, words = _joined(held)
                whole = kept - kept % STEP_WORDS
                for at in range(0, whole, STEP_WORDS):
                    network.learn(around[:, at:at + STEP_WORDS], words[at:at + STEP_WORDS])
                seen, kept, held = seen + whole, kept - whole, [(around[:, whole:], words[whole:])]
    if kept:
        network.learn(*_joined(held))
        seen += kept
    if seen:
        weights = np.concatenate([(part.astype(np.float32) * seen).ravel() for part in network.parts()])
        yield pa.record_batch([pa.array([seen], pa.int64()), pa.array([weights.tobytes()])], names=["seen", "weights"])


def _added(a: tuple[int, np.ndarray], b: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
    return a[0] + b[0], a[1] + b[1]


def train(numbered: DataFrame, occurrences: np.ndarray, rounds: int = ROUNDS) -> WindowNetwork:
    """Train on every word of all documents, each in one round. Sums are formed in a tree of tasks, so the driver gets a few networks only."""
    network = WindowNetwork.start(occurrences)
    for turn in range(rounds):
        trained = numbered.select("numbers").mapInArrow(partial(_train, start=network, turn=turn, rounds=rounds), "seen long, weights binary").rdd
        sums = trained.map(lambda row: (row["seen"], np.frombuffer(row["weights"], np.float32)))
        depth = max(2, ceil(log(max(trained.getNumPartitions(), 2), 16)))
        seen, weights = sums.treeAggregate((0, np.float32(0)), _added, _added, depth)
        if not seen:
            continue
        sizes = np.cumsum([part.size for part in network.parts()])[:-1]
        network = WindowNetwork(*(new.reshape(old.shape) for new, old in zip(np.split(weights / np.float32(seen), sizes), network.parts())))
    return network


def _scored(batches: Iterator[pa.RecordBatch], network: WindowNetwork) -> Iterator[pa.RecordBatch]:
    """Score rows by the network alone."""
    for batch in batches:
        sums, sizes, held, owners, kept = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64), [], [], 0
        for row, numbers in enumerate(batch.column(1)):
            around, words = _windows(numbers.as_py())
            sizes[row] = len(words)
            for start in range(0, len(words), _BLOCK):
                held.append((around[:, start:start + _BLOCK], words[start:start + _BLOCK]))
                owners.append(np.full(len(held[-1][1]), row))
                kept += len(owners[-1])
                if kept >= _BLOCK:
                    sums += np.bincount(np.concatenate(owners), network.log_probabilities(*_joined(held)), len(sums))
                    held, owners, kept = [], [], 0
        if held:
            sums += np.bincount(np.concatenate(owners), network.log_probabilities(*_joined(held)), len(sums))
        yield pa.record_batch([batch.column(0), pa.array(sizes), pa.array(sums)], names=["row", "n_words", "log_likelihood"])


def _share_sums(numbered: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """(row, shares): summed log-shares of a row's words outside the vocabulary among their ``total`` occurrences."""
    pairs = numbered.select("row", F.explode(F.arrays_zip("others", "times")).alias("pair"))
    pairs = pairs.select("row", F.col("pair.others").alias("word"), F.col("pair.times").alias("times"))
    share = F.ln("n") - F.lit(log(max(total, 1)))
    return pairs.join(counts, "word").groupBy("row").agg(F.sum(F.col("times") * share).alias("shares"))


def score_documents(spark: SparkSession, docs: DataFrame, rounds: int = ROUNDS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, log_likelihood, per_word) of every row of ``docs``.

    ``log_likelihood`` is the sum over all words of the whole text and ``per_word`` its mean, for
    comparing texts of different lengths. Null and empty texts have no words, a sum of 0 and a
    null mean. Equal texts score alike. An empty table gives no rows.
    """
    counts = word_counts(docs, text_col)
    known, occurrences = vocabulary(counts)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    numbered = texts.mapInArrow(partial(_number, known=known), f"id {texts.schema['id'].dataType.simpleString()}, numbers binary, "
                                                               "others array<string>, times array<long>")
    numbered = materialize(spark, numbered.withColumn("row", F.monotonically_increasing_id()), "numbered")
    network = train(numbered, occurrences, rounds)
    scored = numbered.select(F.struct("row", "id").alias("row"), "numbers").mapInArrow(
        partial(_scored, network=network), f"row {numbered.select(F.struct('row', 'id')).schema[0].dataType.simpleString()}, n_words long, log_likelihood double")
    scored = scored.select("row.*", "n_words", "log_likelihood")
    whole = scored.join(_share_sums(numbered, counts, int(occurrences[UNKNOWN])), "row", "left").select(
        "id", "n_words", (F.col("log_likelihood") + F.coalesce("shares", F.lit(0.0))).alias("log_likelihood"))
    return whole.withColumn("per_word", F.try_divide("log_likelihood", F.when(F.col("n_words") > 0, F.col("n_words"))))
