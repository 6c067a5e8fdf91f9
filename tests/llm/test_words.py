"""Spelling variants against all pairs of words, and languages of held-out texts."""

import random
from collections import Counter

import numpy as np
import pytest

from aircast.llm import language, spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(words):
    forms, rows = {}, {}
    for word, n in words.items():
        others = sorted((o for o in words if near(word, o)), key=lambda o: (-words[o], o))
        form = others[0] if others and words[others[0]] >= 10 * n else None
        forms[word], rows[word] = form, [form, None, n, len(others), words.get(form)]
    for word, row in rows.items():
        row[1] = word
        while forms[row[1]]:
            row[1] = forms[row[1]]
    return {word: tuple(row) for word, row in rows.items()}


@pytest.mark.parametrize("seed", range(3))
def test_variants_equal_all_pairs(spark, seed):
    # Made-up words over few letters, so that many are near; some are long, one repeats a letter.
    draw = random.Random(seed)
    words = {"".join(draw.choice("abé") for _ in range(draw.choice([1, 2, 5, 6, 7, 7, 8]))): 10 ** draw.randrange(6) for _ in range(300)}
    words |= {"x" * 200: 1000, "x" * 201: 1, "x" * 100 + "y" + "x" * 100: 20}
    table = spark.createDataFrame([(w, n, "kept") for w, n in words.items()], "word string, n long, form string")
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(spark, table).collect()}
    assert found == variants(words)


def test_a_group_of_many_words_is_compared_block_by_block(monkeypatch):
    monkeypatch.setattr(spelling, "_PAIRS", 50)
    draw = np.random.default_rng(1)
    letters = np.unique(draw.integers(1, 5, (400, 5)), axis=0)
    letters[::3, 4] = 0
    letters = np.unique(letters, axis=0)
    found = {(int(a), int(b)) for one, other in spelling.one_error_pairs(letters, 4, np.repeat([3, 9], [10, len(letters) - 10]))
             for a, b in zip(one, other)}
    words = ["".join(chr(96 + c) for c in row if c) for row in letters]
    assert found == {(i, k) for i, a in enumerate(words) for k, b in enumerate(words)
                     if len(a) == 4 and near(a, b) and (i < 10) == (k < 10)}


def test_words_are_runs_of_letters_in_lower_case(spark):
    texts = ["Gardens, GARDENS gardenS1garden", "ÉCOLIERS écoliers", None, "", "ÉCOLIERS"]
    docs = spark.createDataFrame([(t, "kept") for t in texts], "text string, n string")
    assert {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()} == {"gardens": 3, "Écoliers": 2}
    assert spelling.spelling_variants(spark, spelling.word_counts(docs.limit(0))).isEmpty()


def test_languages_of_texts_that_were_not_learned(spark):
    # Made-up sentences of a few usual words.
    usual = {"en": "the and of that with house river morning garden", "de": "der und von dass mit haus fluss morgen garten",
             "fr": "le et de que avec maison rivière matin jardin"}
    draw = random.Random(0)
    rows = [(i, lang, " ".join(draw.choices(usual[lang].split(), k=8)), "kept") for i, lang in enumerate(["en", "de", "fr"] * 60)]
    odd = [(500, "en", None, "x"), (501, "en", "", "x"), (502, "fr", "12 ½ ² !", "x"), (503, None, "der fluss " * 200_000, "x")]
    table = spark.createDataFrame([*rows, *odd, odd[3]], "doc_id long, lang string, text string, score string")
    model = language.fit_languages(table.where("doc_id < 90 OR doc_id >= 500"))
    found = {r["doc_id"]: r["p"] for r in table.select("doc_id", language.predicted_language(spark, model)("text").alias("p")).collect()}
    right = Counter(found[i]["lang_pred"] == lang for i, lang, *_ in rows[90:])
    assert right[True] >= 88 and all(0 <= p["score"] <= 1 for p in found.values())
    assert [tuple(found[i]) for i in (500, 501, 502)] == [("und", 0.0)] * 3 and found[503]["lang_pred"] == "de"


def test_many_languages_share_rows_of_a_matrix_of_bounded_size(spark, monkeypatch):
    table = spark.createDataFrame([("xyzzy " * 9, "a"), ("quux " * 9, "b"), ("plugh " * 9, "c")], "text string, lang string")
    monkeypatch.setattr(language, "MAX_CELLS", 3 << 12)
    model = language.fit_languages(table)
    assert model.table.shape == (1 << 12, 3) and model.predict(["quux", "plugh quux plugh"])[0] == ["b", "c"]
    none = language.fit_languages(table.limit(0))
    assert none.predict(["quux"])[0] == ["und"]
