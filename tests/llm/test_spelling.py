"""Spelling variants against a search of all pairs."""

import collections
import random
import re
from zlib import crc32

from pyspark.sql import functions as F

from fareflow.llm import spelling
from tests.llm.samples import ODD, documents, frame


def near(a, b):
    """Whether one letter put in, left out or replaced turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def expected(counts):
    forms = {}
    for word, n in counts.items():
        close = sorted((-m, other) for other, m in counts.items() if near(word, other))
        form = close[0][1] if close and -close[0][0] >= 2 * n else None
        forms[word] = (form, n, len(close), counts[form] if form else None)
    def root(word):
        return root(forms[word][0]) if forms[word][0] else word
    return sorted((w, f, root(w), n, k, m) for w, (f, n, k, m) in forms.items())


def rows(found):
    return sorted((r["word"], r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found.collect())


def test_variants_equal_a_search_of_all_pairs(spark):
    draw = random.Random(3)
    counts = {"aaaaa": 3, "aaaaaa": 7, "aaaaaaa": 15, "baaaa": 3, "ééééé": 4, "éééée": 9, "×÷×÷×": 3}
    while len(counts) < 700:
        word = "".join(draw.choice("aabéÉtz") for _ in range(draw.randrange(5, 9)))
        counts[word] = draw.choice((3, 3, 4, 7, 7, 20, 60, 500))
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert rows(found) == expected(counts)
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_documents(spark, tmp_path):
    texts = documents() + ODD + [(950 + i, "Étude ÉTUDE naïve_naïve l'heure x×y " * 3) for i in range(80)]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    counts = collections.Counter()
    for i, text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            place = crc32(f"{'' if i is None else i}:{word}".encode())
            counts[word if place % 97 else word[:place % len(word)] + word[place % len(word) + 1:]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert rows(spelling.misspelt_word_groups(spark, str(tmp_path))) == expected(counts)


def test_one_edit_leaves_a_signature_and_a_half(spark):
    assert sorted("".join(spelling.letter_parts())) == sorted(spelling.LETTERS)
    words = spark.createDataFrame([("letter",), ("lettér",), ("leter",), ("rettel",)], "word string")
    pairs = {(r["left"], r["right"]) for r in spelling.near_pairs(words).collect()}
    assert pairs == {("letter", "lettér"), ("leter", "letter")}
    assert words.where(F.col("word").isNull()).transform(spelling.near_pairs).isEmpty()
