"""Small, invented tables with odd rows; results are compared with brute force or a round trip."""

import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aircast.llm import chunk_dedup, grid_join, importance, packing, pseudo_likelihood, simhash, token_files, toxicity, trie_bpe, url_filter
from aircast.llm.components import connected_components
from aircast.llm.encoding import default_tokenizer, library_encoder
from aircast.session import work_path

# Made-up texts: empty, missing, repeated, with runs of white space and a special token.
TEXTS = ["", None, "a b  c", "a b c", " a\nb c", "one two three four", "one two three four", "It's 12 o'clock, é 日本 🙂",
         "x <|endoftext|>  y", "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, kept string")


def test_tokens_equal_the_library_and_decode_back(docs):
    library = Tokenizer.from_file(default_tokenizer())
    draw = random.Random(1)
    odd = ["".join(draw.choice(" \n\tabcTHE's.,-12é日🙂<|>") for _ in range(40)) for _ in range(500)]
    want = [library.encode(t, add_special_tokens=False).ids for t in odd]
    for encoder in (library_encoder(default_tokenizer()), trie_bpe.model(default_tokenizer())[1]):
        assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode_all(odd)] == want
    decoded = {r["id"]: r["text"] for r in trie_bpe.decode(trie_bpe.encode(docs)).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(TEXTS)}


def test_token_files_give_documents_back_in_order(spark, docs):
    read = token_files.read_token_files(token_files.write_token_files(spark, docs, work_path(spark, "tokens"), sequence=16))
    library, start = Tokenizer.from_file(default_tokenizer()), 0
    for row in sorted(read.collect()):
        want = library.encode(TEXTS[row["id"]] or "", add_special_tokens=False).ids + [0]
        assert (row["start"], np.frombuffer(row["value"], "<u4").tolist()) == (start, want)
        start += len(want)


def test_packing_leaves_no_gap_and_needs_few_sequences(spark, docs):
    rows = packing.pack(spark, packing.token_pieces(docs, most=64), 64).collect()
    filled = defaultdict(list)
    for row in rows:
        filled[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in filled.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(filled) == -(-sum(r["length"] for r in rows) // 64)
    assert sorted(packing.fullest(Counter({7: 1, 5: 2, 4: 1}), 10)) == [5, 5]


def test_packing_takes_one_python_process_a_task(spark, docs, monkeypatch):
    plans, written = [], packing.materialize

    def recorded(spark, rows, name):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return written(spark, rows, name)
    monkeypatch.setattr(packing, "materialize", recorded)
    rows = packing.pack(spark, packing.token_pieces(docs, most=64, numbered=True), 64).collect()
    assert [plan.count("MapInArrow") for plan in plans] == [1]
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)
    assert sorted(r[:6] for r in rows) == sorted(r[:6] for r in packing.token_pieces(docs, most=64).collect())


@pytest.mark.parametrize("named", [chunk_dedup.digest, len])
def test_exact_duplicates_also_when_digests_clash(spark, docs, named):
    found = {r["id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in chunk_dedup.exact_duplicates(spark, docs, named=named).collect()}
    assert found[0] == (0, 2, True) and found[1] == (0, 2, False)
    assert found[2] == (2, 2, True) and found[3] == (2, 2, False) and found[4][:2] == (4, 1)
    assert found[6] == (5, 2, False)


@pytest.mark.parametrize(("crowd", "most"), [(4096, 1), (4096, 2), (4096, 3), (2, 1), (2, 2)])
def test_near_fingerprints_equal_brute_force(spark, monkeypatch, crowd, most):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    draw = random.Random(most)
    bits = sorted({draw.choice([0, -1, 12345]) ^ (1 << draw.randrange(62)) ^ (1 << draw.randrange(62)) for _ in range(60)})
    prints = spark.createDataFrame(list(zip(bits, range(len(bits)))), "bits long, id long")
    root = list(range(len(bits)))
    for a in range(len(bits)):
        for b in range(a):
            if ((bits[a] ^ bits[b]) & (2**64 - 1)).bit_count() <= most:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    found = {r["node"]: r["component"] for r in connected_components(spark, simhash.near_links(spark, prints, most)).collect()}
    assert [found.get(i, i) for i in range(len(bits))] == root


def test_near_vectors_equal_brute_force(spark):
    random_ = np.random.default_rng(0)
    centres = random_.standard_normal((5, 8))
    rows = [(i, (centres[i % 5] + 0.25 * random_.standard_normal(8)).tolist()) for i in range(60)]
    rows += [(60, rows[0][1]), (61, None), (62, [0.0] * 8), (63, [float("nan")] * 8)]
    found = {r["id"]: r["n_links"] for r in grid_join.near_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([v for _, v in rows[:61]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert [found[i] for i in range(61)] == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()
    assert found[61] == found[62] == found[63] == 0


def test_url_rules_and_model(spark):
    urls = [None, "no scheme", "http://EXAMPLE.com/en/1", "http://www.example.com/en/1?x", "https://a.net/fr/2", "http://free-casino.org/en/3", "http://gardening.org/en/3"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rows = sorted(url_filter.judge_urls(pages, url_filter.fit_url_model(url_filter.labelled_urls(spark))).collect())
    assert [r["verdict"] for r in rows] == ["allow", "allow", "block", "allow", "block", "block", "allow"]
    assert [r["rule"] for r in rows] == [None, None, "example.com/en/", "www.example.com/en/", "net/fr/", None, None]


def test_the_model_judges_urls_without_a_host(spark):
    # Learned from made-up paths alone, so only the path can tell.
    labelled = spark.createDataFrame([(f"file:///{word}/{k}", int(word == "casino")) for word in ("casino", "garden") for k in "abcdef"], "url string, label int")
    pages = spark.createDataFrame([(1, "file:///casino"), (2, "file:///garden")], "page_id int, url string")
    found = url_filter.judge_urls(pages, url_filter.fit_url_model(labelled))
    assert [r["verdict"] for r in sorted(found.collect())] == ["block", "allow"]
    assert url_filter.judge_urls(pages.limit(0), url_filter.fit_url_model(labelled)).isEmpty()


def test_classifiers_learn_labels(spark):
    # Made-up texts: every fourth one insults, every fifth one is junk.
    texts = [(i, "the calm river ran on " * 5 + ("you idiot " if i % 4 == 0 else "") + ("### $$$ " * 60 if i % 5 == 0 else ""),
              int(i % 5 != 0), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame([*texts, (None, None, None, None)], "doc_id long, text string, quality int, toxic int")
    rows, labels = table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")
    model = toxicity.fit_toxicity(rows, labels)
    assert ((model.score([t[1] for t in texts]) >= 0.3) == [bool(t[3]) for t in texts]).all()
    kept = importance.resample(spark, rows, importance.fit_log_ratios(rows, labels)).where("kept").select("id").collect()
    assert {r["id"] for r in kept} >= {t[0] for t in texts if t[2]} and len(kept) <= 165


def test_language_model_prefers_usual_order(spark):
    usual = "the cat sat on the mat and the dog lay by the door"
    rows = [(i, usual) for i in range(300)] + [(300, " ".join(sorted(usual.split()))), (301, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["id"]: r["per_word"] for r in pseudo_likelihood.score_documents(spark, table).where(F.col("id") >= 299).collect()}
    assert found[299] > found[300] and found[301] is None


@pytest.mark.parametrize("rounds", [1, 2, 3])
@pytest.mark.parametrize("step", [7, 8192])
def test_language_model_learns_every_word_once(monkeypatch, rounds, step):
    learned = Counter()
    monkeypatch.setattr(pseudo_likelihood, "STEP_WORDS", step)
    monkeypatch.setattr(pseudo_likelihood.WindowNetwork, "learn",
                        lambda self, around, words: learned.update(zip(*around.tolist(), words.tolist())))
    known = {f"w{i}": i for i in range(2, 2000)}
    texts = pa.record_batch([pa.array(range(5)), pa.array([" ".join(list(known)[:900]), None, " ".join(list(known)[900:]), "", "w5"])], names=["id", "text"])
    numbered = [batch.select(["numbers"]) for batch in pseudo_likelihood._number(iter([texts]), known)]
    start = pseudo_likelihood.WindowNetwork.start(np.ones(pseudo_likelihood.VOCABULARY))
    for turn in range(rounds):
        list(pseudo_likelihood._train(iter(numbered), start, turn, rounds))
    end, want = pseudo_likelihood.END, Counter([(1, 1, 1, 1, 5)])
    for part in (range(2, 902), range(902, 2000)):
        marked = [end, end, *part, end, end]
        want.update((*marked[i - 2:i], *marked[i + 1:i + 3], marked[i]) for i in range(2, len(marked) - 2))
    assert learned == want


def test_language_model_beats_word_frequencies_on_few_texts(spark):
    # Made-up texts in which a word tells the next one; a task gets a few hundred words.
    draw = random.Random(3)
    texts = [" ".join(f"a{k} b{k}" for k in draw.choices(range(20), k=10)) for _ in range(200)]
    counts = Counter(" ".join(texts).split())
    known = {word: number for number, word in enumerate(counts, start=2)}
    occurrences = np.zeros(pseudo_likelihood.VOCABULARY)
    occurrences[2:2 + len(counts)] = list(counts.values())
    numbered = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(8).mapInArrow(
        partial(pseudo_likelihood._number, known=known), "id long, numbers binary, others array<string>, times array<long>").cache()
    rows = numbered.select("id", "numbers").toArrow().to_batches()

    def total(network):
        return sum(sum(batch.column(2).to_pylist()) for batch in pseudo_likelihood._scored(iter(rows), network))

    frequencies = sum(n * np.log(n / counts.total()) for n in counts.values())
    assert total(pseudo_likelihood.WindowNetwork.start(occurrences)) == pytest.approx(frequencies, rel=0.01)
    assert total(pseudo_likelihood.train(numbered, occurrences)) > frequencies


def test_language_model_tells_rare_words_apart(spark, monkeypatch):
    # Made-up words: the vocabulary takes the 2302 that occur four times, so the others are outside it.
    often = [f"w{i}" for i in range(pseudo_likelihood.VOCABULARY - 2)] * 4
    texts = [" ".join(often), "twin twin", "twin", "qzx", None, "qzy qzy qzx"]
    ids = [0, 1, 1, None, 4, 5]
    table = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    found = {(r["id"], r["n_words"]): r["log_likelihood"] for r in pseudo_likelihood.score_documents(spark, table).collect()}
    assert len(found) == len(texts) and found[4, 0] == 0
    # "twin" occurs three times and "qzx" twice among seven; alone in a text, the network sees them alike.
    assert found[1, 1] - found[None, 1] == pytest.approx(np.log(3 / 2), abs=1e-4)
    assert found[5, 3] < 3 * np.log(2 / 7)


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    assert chunk_dedup.exact_duplicates(spark, none).isEmpty()
    assert simhash.near_duplicates(spark, none).isEmpty()
    assert packing.pack(spark, packing.token_pieces(none)).isEmpty()
    assert pseudo_likelihood.score_documents(spark, none).isEmpty()
    assert token_files.read_token_files(token_files.write_token_files(spark, none, work_path(spark, "tokens"))).isEmpty()
