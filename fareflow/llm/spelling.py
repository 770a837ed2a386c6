"""Spelling variants: words that differ by one letter, each led to its most common form.

Words are compared as multisets of letters. Seen as binary vectors, with a place for each
letter and its how-manieth occurrence, the vectors of near words differ in two places at
most. The letters are dealt into four parts, so two of the parts always agree: every word
gets a signature for each choice of two parts, and only words with an equal signature are
compared (partition and enumerate). One edit also leaves one half of a word as it is, so
that half is part of the key; without it, words of the same letters in any order would meet.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.session import cut_lineage

#: A word is a run of these letters.
WORD = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Shorter and rarer words have no variants.
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: Of all running words in a document, one of so many is misspelt on purpose (a letter less).
MISSPELT = 97
#: A form is at least so many times as common as its variants.
FORM_RATIO = 2
PARTS = 4
#: Letters from common to rare, so that dealing them out in turn makes parts of like weight.
LETTERS = "etaoinshrdlcumwfgypbvkjxqz" + "".join(map(chr, range(0xC0, 0x100)))


def running_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every word of every text (columns doc_id, word), A-Z in lower case; null texts have none."""
    found = F.regexp_extract_all(docs[text_column].cast("string"), F.lit(WORD), F.lit(0))
    words = docs.select(docs[id_column].cast("string").alias("doc_id"), F.explode(found).alias("word"))
    word = F.col("word")
    # lower() also changes accented capitals, but it is a quick test of whether there is anything to change.
    return words.withColumn("word", F.when(F.lower(word) == word, word).otherwise(F.translate(word, CAPITALS, CAPITALS.lower())))


def misspell(words: DataFrame, one_in: int = MISSPELT) -> DataFrame:
    """Leave a letter out of one in ``one_in`` words, chosen by a checksum of id and word.

    This puts known variants into clean text, so that the search for them can be measured.
    A word misses the same letter wherever it stands in a document. A null id counts as empty.
    """
    chosen = words.withColumn("_sum", F.crc32(F.concat(F.coalesce("doc_id", F.lit("")), F.lit(":"), "word").cast("binary")))
    at = (F.col("_sum") % F.length("word")).cast("int")
    rest = F.concat(F.col("word").substr(F.lit(1), at), F.col("word").substr(at + 2, F.length("word")))
    return chosen.withColumn("word", F.when(F.col("_sum") % one_in == 0, rest).otherwise(F.col("word"))).drop("_sum")


def letter_parts(parts: int = PARTS) -> list[str]:
    """The letters dealt into parts, there and back, so that no part gets all the common ones."""
    turns = [*range(parts), *reversed(range(parts))]
    return ["".join(c for i, c in enumerate(LETTERS) if turns[i % len(turns)] == part) for part in range(parts)]


def signatures(word: Column) -> Column:
    """A signature for each choice of two parts to leave out: the letters that remain, in order."""
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    return F.array(*(F.translate(letters, a + b, "") for a, b in combinations(letter_parts(), 2)))


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs (left, right) of distinct words that differ by one letter put in, left out or replaced.

    The shorter word of a pair has ``shared`` letters, so a word has keys for its own length
    and for one letter less.
    """
    length = F.length("word")
    halves = F.array(*(F.struct(shared.alias("shared"), F.lit(end).alias("end"), half.alias("half"))
                       for shared in (length - 1, length)
                       for end, half in (("first", F.col("word").substr(F.lit(1), F.floor(shared / 2).cast("int"))),
                                         ("last", F.right("word", shared - F.floor(shared / 2).cast("int"))))))
    keyed = (words.select("word", F.posexplode(signatures(F.col("word"))).alias("choice", "letters"), halves.alias("halves"))
             .select("word", "choice", "letters", F.explode("halves").alias("half"))
             .select("word", F.xxhash64("choice", "letters", "half").alias("key")))
    left, right = keyed.toDF("left", "key"), keyed.toDF("right", "key")
    near = (F.col("left") < F.col("right")) & (F.levenshtein("left", "right", 1) == 1)
    return left.join(right, "key").where(near).select("left", "right").distinct()


def spelling_variants(words: DataFrame) -> DataFrame:
    """The form of each word of ``words`` (word, n: its count).

    The form is the most common near word (of equals the first by code points), if it is at
    least FORM_RATIO times as common as the word. As counts rise from form to form, following
    the forms ends at a root. Words must be distinct; an empty table gives an empty result.

    Returns word, form (or null), root, n, n_near (number of near words) and form_n.
    """
    words = cut_lineage(words.select("word", F.col("n").cast("long")))
    pairs = near_pairs(words)
    both = pairs.union(pairs.select("right", "left")).toDF("word", "near")
    order = F.struct((-F.col("near_n")).alias("rank"), F.col("near"))
    best = (both.join(words.toDF("near", "near_n"), "near").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(order).alias("best")))
    common = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    found = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.rank")).alias("form_n")))
    return found.join(roots(found.where("form IS NOT NULL").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(forms: DataFrame) -> DataFrame:
    """End of the chain of forms from each word (word, form). Each round doubles the steps taken."""
    ways = cut_lineage(forms.toDF("word", "root"))
    while True:
        ahead = ways.toDF("root", "next")
        if ways.join(ahead, "root", "left_semi").isEmpty():
            return ways
        ways = cut_lineage(ways.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def misspelt_word_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms of the words of all documents, some of which are misspelt on purpose beforehand."""
    words = misspell(running_words(spark.read.parquet(f"{data_dir}/documents.parquet")))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return spelling_variants(counts.where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT)))
