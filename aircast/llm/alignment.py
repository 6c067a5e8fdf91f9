"""Which tokens of two tokenizers cover the same text, and how often over the whole corpus.

Both tokenizers cut a text into tokens. Where tokens of both end at the same byte, the text is cut
into groups; tokens of one group are linked. A pair of token ids counts once for every document
that links it.

The pairs of a run of documents are sorted by the first tokenizer's id, dealt out by that id and
compressed. One task gets all runs of a share of the ids and merges them in order with a heap,
which gives the number of documents of each pair, and at the end of each id the highest of its
numbers. What a run's pairs came to then goes back to the run, whose documents add it up.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from aircast.llm.encoding import default_tokenizer
from aircast.llm.trie_bpe import byte_letters
from aircast.session import materialize

#: Links in a run of documents.
RUN_LINKS = 3_000_000
#: Shares that the first tokenizer's ids are dealt into, at least.
SHARES = 64
#: Segments of text whose tokens a worker remembers, and characters taken at a time.
_REMEMBERED, _CHARS = 300_000, 1_000_000
#: Rows aligned at a time at most.
_ROWS = 5000
#: A single space or line feed between other characters starts a new token in both tokenizers.
_CUTS = re.compile(r"(?<=\S)(?=[ \n]\S)")
#: Bits of the second tokenizer's ids, and of a document's place in its run.
_B_BITS, _DOCUMENT_BITS = 20, 16
_LAST_PLACE = (1 << _DOCUMENT_BITS) - 1
_STATS = ("n_a", "n_b", "n_groups", "n_links")
#: Columns of a run's rows after its number and the document's id. Documents have no share, shares have no place.
_COLUMNS = [("share", pa.int32()), ("place", pa.int32()), *((name, pa.int64()) for name in _STATS), ("groups_sha256", pa.string()),
            *((name, pa.binary()) for name in ("pairs", "documents", "places", "times"))]
_SQL_TYPES = {pa.int32(): "int", pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}


def default_pieces() -> str:
    """Path of the second tokenizer's file when a caller names none."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed whole numbers; bytes of one rank stand together."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T).tobytes(), 3)


def _unpacked(packed: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


@dataclass
class Aligned:
    """Segments of text: numbers of tokens, groups and links of each, its groups as text, and its links' pairs."""

    stats: np.ndarray     # (segments, 4)
    valid: np.ndarray
    groups: pa.Array
    starts: np.ndarray    # of each segment's pairs
    pairs: np.ndarray


class Tokenizers:
    """A byte-level ``tokenizers`` file and a ``sentencepiece`` file that puts a space before each text."""

    def __init__(self, first: str, second: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        letters = byte_letters()
        added = {number: token.content for number, token in self._a.get_added_tokens_decoder().items()}
        tokens = {number: added[number].encode() if number in added else bytes(letters[c] for c in token)
                  for token, number in self._a.get_vocab(with_added_tokens=True).items()}
        self._a_bytes = [tokens.get(number, b"") for number in range(max(tokens) + 1)]
        b = self._b
        self._b_bytes = [bytes([int(b.id_to_piece(k)[3:-1], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
                         for k in range(b.vocab_size())]
        if len(self._b_bytes) > 1 << _B_BITS or any(b" " in t.lstrip(b" ") or b"\n" in t[1:] for t in self._b_bytes):
            raise ValueError("the second tokenizer has too many tokens, or some that reach from one word into the next")
        self._a_sizes, self._b_sizes = (np.array([len(t) for t in x]) for x in (self._a_bytes, self._b_bytes))

    def align(self, segments: list[str]) -> Aligned:
        """Align segments that start with a space or a line feed; tokens of both must give back a segment's bytes."""
        a = [found.ids for found in self._a.encode_batch_fast(segments, add_special_tokens=False)]
        # The space that is put before a text stands for the segment's own, or is taken off before a line feed.
        b = self._b.encode([s[1:] if s[0] == " " else s for s in segments], num_threads=1)
        b = [ids if s[0] == " " else ids[1:] for s, ids in zip(segments, b)]
        valid = np.array([b"".join(map(self._a_bytes.__getitem__, x)) == (want := s.encode()) == b"".join(map(self._b_bytes.__getitem__, y))
                          for s, x, y in zip(segments, a, b)], dtype=bool)
        a, b = ([ids if ok else [] for ids, ok in zip(x, valid)] for x in (a, b))
        return _linked(a, b, valid, self._a_sizes, self._b_sizes)


def _linked(a: list[list[int]], b: list[list[int]], valid: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> Aligned:
    """Groups and links of segments whose tokens cover the same bytes."""
    counts = [np.array([len(ids) for ids in x], np.int64) for x in (a, b)]
    ids = [np.fromiter((i for one in x for i in one), np.int64, int(n.sum())) for x, n in zip((a, b), counts)]
    ends = [np.cumsum(sizes[x]) for sizes, x in zip((a_sizes, b_sizes), ids)]
    # Segments lie one behind the other, so a place where both end never lies within another segment.
    shared = np.intersect1d(*ends, assume_unique=True)
    upto = [np.searchsorted(e, shared, "right") for e in ends]
    per_group = [np.diff(u, prepend=0) for u in upto]
    owner = np.repeat(np.arange(len(a)), counts[0])[upto[0] - 1] if len(shared) else np.zeros(0, np.int64)
    links = per_group[0] * per_group[1]
    group = np.repeat(np.arange(len(shared)), links)
    inner = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
    first = [(u - n)[group] for u, n in zip(upto, per_group)]
    pairs = ids[0][first[0] + inner // per_group[1][group]] << _B_BITS | ids[1][first[1] + inner % per_group[1][group]]
    n_groups = np.bincount(owner, minlength=len(a))
    n_links = np.bincount(owner, links, len(a)).astype(np.int64)
    words = [pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, u), pa.int32()), pa.array(x).cast(pa.string())), ",")
             for u, x in zip(upto, ids)]
    told = pc.binary_join_element_wise(*words, "|")
    bounds = pa.array(np.append(0, np.cumsum(n_groups)), pa.int32())
    return Aligned(np.column_stack([*counts, n_groups, n_links]), valid,
                   pc.binary_join(pa.ListArray.from_arrays(bounds, told), ";"), np.append(0, np.cumsum(n_links)), pairs)


class _Memory:
    """What is known of segments, by number. The newest are forgotten first, as frequent ones come early."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.number: dict[str, int] = {}
        self.known = _linked([], [], np.zeros(0, bool), np.ones(1, np.int64), np.ones(1, np.int64))

    def look_up(self, segments: list[str]) -> np.ndarray:
        """Numbers of segments; new ones are aligned together."""
        if len(self.number) > _REMEMBERED:
            keep = _REMEMBERED // 2
            old = self.known
            self.number = dict(islice(self.number.items(), keep))
            self.known = Aligned(old.stats[:keep], old.valid[:keep], pa.concat_arrays([old.groups[:keep]]), old.starts[:keep + 1],
                                 old.pairs[:old.starts[keep]].copy())
        new = [s for s in segments if s not in self.number]
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            old, found = self.known, self.tokenizers.align(new)
            self.known = Aligned(np.concatenate([old.stats, found.stats]), np.concatenate([old.valid, found.valid]),
                                 pa.concat_arrays([old.groups, found.groups]),
                                 np.concatenate([old.starts, old.starts[-1] + found.starts[1:]]), np.concatenate([old.pairs, found.pairs]))
        return np.fromiter(map(self.number.__getitem__, segments), np.int64, len(segments))


_MEMORIES: dict[tuple[str, str], _Memory] = {}


def _memory(first: str, second: str) -> _Memory:
    """Tokenizers and remembered segments, shared by the tasks of one Python worker."""
    if (first, second) not in _MEMORIES:
        _MEMORIES[first, second] = _Memory(Tokenizers(first, second))
    return _MEMORIES[first, second]


def _gathered(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of several stretches, one behind the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class _Run:
    """Documents whose pairs are sorted and dealt out together."""

    def __init__(self, number: int, kind: pa.DataType):
        self.number, self.kind = number, kind
        self.ids, self.stats, self.digests, self.records = [], [], [], []
        self.links = 0

    def add(self, ids: list, texts: list[str | None], memory: _Memory) -> None:
        """Align the segments of texts; one that its tokens don't give back has no tokens at all."""
        split = [_CUTS.split(" " + text) if text else [] for text in texts]
        flat = pa.array([s for segments in split for s in segments], pa.string()).dictionary_encode()
        numbers = memory.look_up(flat.dictionary.to_pylist())[flat.indices.to_numpy()]
        sizes, known = np.array([len(s) for s in split], np.int64), memory.known
        row = np.repeat(np.arange(len(texts)), sizes)
        broken = np.bincount(row, ~known.valid[numbers], len(texts)) > 0
        numbers, row = numbers[~broken[row]], row[~broken[row]]
        stats = np.column_stack([np.bincount(row, known.stats[numbers, k], len(texts)) for k in range(len(_STATS))]).astype(np.int64)
        bounds = np.searchsorted(row, np.arange(len(texts) + 1))
        groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), known.groups.take(pa.array(numbers))), ";")
        self.digests += [hashlib.sha256(g.as_py().encode()).hexdigest() if n else "" for g, n in zip(groups, stats[:, 0])]
        links = known.stats[numbers, 3]
        pairs = known.pairs[_gathered(known.starts[numbers], links)]
        record = pairs << _DOCUMENT_BITS | np.repeat(row + len(self.ids), links)
        self.records.append(np.unique(record, return_counts=True))
        self.ids += ids
        self.stats.append(stats)
        self.links += len(record)

    def close(self, shares: int) -> Iterator[pa.RecordBatch]:
        """The run's documents, then for each share of the ids its pairs and the documents that link them."""
        stats, size = np.concatenate(self.stats), len(self.ids)
        yield self._rows(size, id=pa.array(self.ids, self.kind), place=range(size), groups_sha256=self.digests,
                         **{name: stats[:, k] for k, name in enumerate(_STATS)})
        record, times = (np.concatenate(x) for x in zip(*self.records))
        order = np.argsort(record)
        order = order[np.argsort((record[order] >> (_B_BITS + _DOCUMENT_BITS)) % shares, kind="stable")]
        record, times = record[order], times[order]
        share = (record >> (_B_BITS + _DOCUMENT_BITS)) % shares
        found = {name: [] for name in ("share", "pairs", "documents", "places", "times")}
        for part in np.split(np.arange(len(record)), np.flatnonzero(np.diff(share)) + 1) if len(record) else []:
            pair = record[part] >> _DOCUMENT_BITS
            first = np.flatnonzero(np.diff(pair, prepend=-1))
            found["share"].append(int(share[part[0]]))
            found["pairs"].append(_packed(np.diff(pair[first], prepend=0)))
            found["documents"].append(_packed(np.diff(np.append(first, len(pair))).astype("<u4")))
            found["places"].append(_packed(np.diff((record[part] & _LAST_PLACE).astype("<u2"), prepend=np.uint16(0))))
            found["times"].append(_packed(times[part].astype("<u4")))
        yield self._rows(len(found["share"]), **found)

    def _rows(self, size: int, **columns) -> pa.RecordBatch:
        schema = pa.schema([("run", pa.int64()), ("id", self.kind), *_COLUMNS])
        columns |= {"run": [self.number] * size}
        return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema],
                               schema=schema)


def _align(batches: Iterator[pa.RecordBatch], first: str, second: str, shares: int) -> Iterator[pa.RecordBatch]:
    """Runs of a task's documents."""
    part, runs, run = TaskContext.get().partitionId(), 0, None
    for batch in batches:
        chars = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(np.maximum(chars // _CHARS, np.arange(len(chars)) // _ROWS))) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(chars)]):
            if run is None:
                run, runs = _Run(part << 32 | runs, batch.schema.field(0).type), runs + 1
            run.add(batch.column(0)[a:b].to_pylist(), batch.column(1)[a:b].to_pylist(), _memory(first, second))
            if run.links >= RUN_LINKS or len(run.ids) > _LAST_PLACE - _ROWS:
                yield from run.close(shares)
                run = None
    if run is not None:
        yield from run.close(shares)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the pairs of each share of the ids over all runs; rows come sorted by share."""
    def counted(share: int, rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
        pairs = [np.cumsum(_unpacked(packed, "<i8")) for _, packed, _ in rows]
        sizes = [_unpacked(packed, "<u4") for _, _, packed in rows]
        known, totals = merged_counts(pairs, sizes)
        side = known >> _B_BITS
        first = np.flatnonzero(np.diff(side, prepend=-1))
        best = totals == np.repeat(np.maximum.reduceat(totals, first), np.diff(np.append(first, len(side))))
        told = totals * 2 + best
        return pa.record_batch([pa.array([run for run, _, _ in rows]), pa.array([share] * len(rows), pa.int32()),
                                pa.array([_packed(told[np.searchsorted(known, one)]) for one in pairs], pa.binary())],
                               names=["run", "share", "counts"])

    current, rows = None, []
    for batch in batches:
        for run, share, pairs, documents in zip(*(column.to_pylist() for column in batch.columns)):
            if share != current and rows:
                yield counted(current, rows)
                rows = []
            current = share
            rows.append((run, pairs, documents))
    if rows:
        yield counted(current, rows)


def merged_counts(pairs: list[np.ndarray], documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in order and the sums of their documents, from runs that are sorted each."""
    runs = ((p << _DOCUMENT_BITS | n).tolist() for p, n in zip(pairs, documents))
    known, totals, last, total = [], [], -1, 0
    for one in heapq.merge(*runs):
        pair = one >> _DOCUMENT_BITS
        if pair != last:
            known.append(last)
            totals.append(total)
            last, total = pair, 0
        total += one & _LAST_PLACE
    return np.array([*known[1:], last], np.int64), np.array([*totals[1:], total], np.int64)


def _finish(rows: pa.Table, counts: pa.Table, kind: pa.DataType) -> pa.Table:
    """Add up what the pairs of a run came to for each of its documents."""
    documents = rows.filter(pc.is_null(rows["share"])).sort_by("place")
    told = dict(zip(counts["share"].to_pylist(), counts["counts"]))
    best, sums = np.zeros(len(documents)), np.zeros(len(documents))
    records = rows.filter(pc.is_valid(rows["share"]))
    for share, linked, places, times in zip(*(records[c] for c in ("share", "documents", "places", "times"))):
        count = np.repeat(_unpacked(told[share.as_py()].as_py(), "<i8"), _unpacked(linked.as_py(), "<u4"))
        place, times = np.cumsum(_unpacked(places.as_py(), "<u2"), dtype=np.uint16), _unpacked(times.as_py(), "<u4")
        best += np.bincount(place, times * (count & 1), len(best))
        sums += np.bincount(place, times * (count >> 1), len(sums))
    return pa.table([documents["id"].cast(kind), *(documents[c] for c in _STATS), pa.array(best.astype(np.int64)),
                     pa.array(sums.astype(np.int64)), documents["groups_sha256"]],
                    names=["id", *_STATS, "n_best", "count_sum", "groups_sha256"])


def align_tokens(spark: SparkSession, docs: DataFrame, first: str | None = None, second: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every row of ``docs``.

    ``first`` is a byte-level ``tokenizers`` file, ``second`` a ``sentencepiece`` file. Both encode
    the text with a space before it; special tokens in it are plain text. ``n_best`` counts links
    whose pair is linked by as many documents as any pair of that first id, and ``count_sum`` adds
    up the documents of all links' pairs. ``groups_sha256`` is the digest of the groups, as
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that either tokenizer doesn't give back,
    have no tokens: zeros and an empty digest. Rows that repeat an id or a text count as rows of
    their own. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType
    shares = max(SHARES, rows.rdd.getNumPartitions())
    work = partial(_align, first=first or default_tokenizer(), second=second or default_pieces(), shares=shares)
    columns = ", ".join(f"{name} {_SQL_TYPES[type_]}" for name, type_ in _COLUMNS)
    runs = materialize(spark, rows.mapInArrow(work, f"run long, id {kind.simpleString()}, {columns}"), "alignment-runs")
    pairs = runs.where("share IS NOT NULL").select("run", "share", "pairs", "documents")
    counts = pairs.repartition("share").sortWithinPartitions("share").mapInArrow(_merge, "run long, share int, counts binary")
    return runs.drop("pairs").groupBy("run").cogroup(counts.groupBy("run")).applyInArrow(
        partial(_finish, kind=to_arrow_type(kind)), f"id {kind.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
                                                    "n_best long, count_sum long, groups_sha256 string")
