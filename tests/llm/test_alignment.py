"""Token alignment against a plain version that walks both token lists."""

import hashlib
import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aircast.llm import alignment
from aircast.llm.encoding import default_tokenizer
from aircast.llm.trie_bpe import byte_letters

# Made-up texts: runs of white space, special tokens as text, signs that one tokenizer doesn't give back.
TEXTS = ["", None, " ", "a b  c", "the cat sat\non the mat.\nIt sat", "the cat sat\non the mat.\nIt sat", "\nx\n\ny \t z ", "▁ marks a space",
         "x <|endoftext|> <s> <0x41>", "日本 🙂 é", "naïve café " * 400]


def plain(texts):
    first, second = Tokenizer.from_file(default_tokenizer()), SentencePieceProcessor(model_file=alignment.default_pieces())
    first.encode_special_tokens = True
    letters, names = byte_letters(), {number: token for token, number in first.get_vocab(with_added_tokens=True).items()}
    rows, links = [], []
    for text in texts:
        want, groups = f" {text}".encode(), []
        a = [(i, bytes(letters[c] for c in names[i])) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in (second.encode(text) if text else [])]
        if text and b"".join(t for _, t in a) == want == b"".join(t for _, t in b):
            sizes = [np.cumsum([len(t) for _, t in x]).tolist() for x in (a, b)]
            start = 0
            for end in sorted(set(sizes[0]) & set(sizes[1])):
                groups.append([[i for (i, _), at in zip(x, size) if start < at <= end] for x, size in zip((a, b), sizes)])
                start = end
        links.append([(i, k) for x, y in groups for i in x for k in y])
        told = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        rows.append([sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links[-1]),
                     hashlib.sha256(told.encode()).hexdigest() if groups else ""])
    count = Counter(pair for found in links for pair in set(found))
    best = Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return [(*row[:4], sum(count[p] == best[p[0]] for p in found), sum(count[p] for p in found), row[4]) for row, found in zip(rows, links)]


def test_alignment_equals_a_plain_walk(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, run string").repartition(3)
    found = {r["id"]: tuple(r)[1:] for r in alignment.align_tokens(spark, docs).collect()}
    assert [found[i] for i in range(len(TEXTS))] == plain(TEXTS)
    assert alignment.align_tokens(spark, docs.limit(0)).isEmpty()


def test_rows_without_or_with_equal_ids_stay_apart(spark):
    docs = spark.createDataFrame([(None, "one two"), (1, "one"), (1, "one two three")], "doc_id int, text string")
    want = plain(["one two", "one", "one two three"])
    assert sorted(tuple(r)[1:] for r in alignment.align_tokens(spark, docs).collect()) == sorted(want)


def test_short_runs_and_few_remembered_segments_change_nothing():
    # Within one process, so that the small limits hold.
    import pyarrow as pa

    memory = alignment._Memory(alignment.Tokenizers(default_tokenizer(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    run = alignment._Run(0, pa.int64())
    old, alignment._REMEMBERED = alignment._REMEMBERED, 4
    try:
        for i, text in enumerate(TEXTS):
            run.add([i], [text], memory)
    finally:
        alignment._REMEMBERED = old
    assert [(*map(int, s), d) for s, d in zip(np.concatenate(run.stats), run.digests)] == [(*r[:4], r[6]) for r in plain(TEXTS)]


def test_merged_counts_add_up():
    draw = np.random.default_rng(0)
    runs = [np.unique(draw.integers(0, 50, 30)) for _ in range(7)]
    known, totals = alignment.merged_counts(runs, [np.arange(len(r)) + 1 for r in runs])
    want = Counter()
    for run in runs:
        want.update(dict(zip(run.tolist(), range(1, len(run) + 1))))
    assert dict(zip(known.tolist(), totals.tolist())) == want and (np.diff(known) > 0).all()
