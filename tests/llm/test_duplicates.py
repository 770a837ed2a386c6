"""Exact and near duplicates, repeated passages and benchmark texts against brute force."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from fareflow.llm import components, decontamination, exact_dedup, simhash, substring_dedup
from tests.llm.samples import ODD, documents, frame, prose, word


def lowered(text):
    return (text or "").encode().lower()


def test_fingerprints_of_parts_combine():
    draw = random.Random(1)
    text = prose(draw, 5000).encode()
    for cut in (0, 1, 4096, 4097, len(text)):
        left, right = exact_dedup.fingerprint(text[:cut]), exact_dedup.fingerprint(text[cut:])
        assert exact_dedup.joined(left, right, len(text) - cut) == exact_dedup.fingerprint(text)
    value = 0
    for byte in text[:300]:
        value = (value * exact_dedup.BASES[0] + byte) % exact_dedup.PRIMES[0]
    assert exact_dedup.fingerprint(text[:300])[0] == value


@pytest.mark.parametrize("collide", [False, True])
def test_exact_duplicates(spark, monkeypatch, collide):
    rows = documents() + ODD
    if collide:  # every text of a length gets the same fingerprint: the comparison must tell them apart
        rows = [(i, t) for i, t in documents(20)] + [(50, "abc"), (51, "abd"), (52, "ABC"), (53, "abd"), (54, "xyz")]
        monkeypatch.setattr(exact_dedup, "_keys", lambda texts: np.full(len(texts), 77, np.uint64))
        texts = exact_dedup.texts_of(frame(spark, rows), "doc_id", "text").toArrow()
        marks = [m for b in texts.to_batches() for m in exact_dedup._marks([b])]
        assert {x for m in marks for x in m["fingerprint"].to_pylist()} == {77}
        monkeypatch.undo()
        monkeypatch.setattr(exact_dedup, "BASES", (0, 0))  # only the last byte counts
        monkeypatch.setattr(exact_dedup, "_POWERS", exact_dedup._powers())
    found = exact_dedup.exact_duplicates(frame(spark, rows), piece_bytes=1000).collect()
    groups = {}
    for i, text in rows:
        groups.setdefault(lowered(text), []).append(i)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text).hexdigest()) for i in ids]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_dropping_duplicates_keeps_one_row_of_each_text(spark):
    rows = documents() + ODD
    kept = exact_dedup.drop_exact_duplicates(frame(spark, rows))
    assert kept.columns == frame(spark, rows).columns
    with_id = [lowered(r["text"]) for r in kept.collect() if r["doc_id"] is not None]
    assert len(with_id) == len(set(with_id))
    assert set(with_id) == {lowered(t) for i, t in rows if i is not None}


def brute_simhash(text):
    words = lowered(text).split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_golay_decoding_corrects_three_errors():
    draw = random.Random(3)
    for _ in range(200):
        index = draw.randrange(4096)
        word = index << 11 | simhash._remainder(index << 11)
        for bit in draw.sample(range(23), draw.randrange(4)):
            word ^= 1 << bit
        assert simhash.codeword_index(np.array([word]))[0] == index


def test_fingerprints_within_two_bits_share_a_key():
    draw = random.Random(4)
    for _ in range(300):
        one = draw.getrandbits(64)
        two = one
        for bit in draw.sample(range(64), draw.randrange(3)):
            two ^= 1 << bit
        keys = simhash.fuzzy_keys(np.array([one, two], np.uint64))
        assert set(keys[0].tolist()) & set(keys[1].tolist())


def test_near_duplicates(spark):
    rows = documents(90) + ODD
    found = simhash.near_duplicates(frame(spark, rows)).collect()
    prints = sorted({brute_simhash(t) for _, t in rows})
    group = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (a ^ b).bit_count() <= 2)
    first = {}
    for i, text in rows:
        if i is not None:
            root = group[brute_simhash(text)]
            first[root] = min(first.get(root, i), i)
    expected = [(i, f"{brute_simhash(t):016x}", first.get(group[brute_simhash(t)])) for i, t in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_connected_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(50, 70)] + [(7, 7), (80, 81), (81, 80)]
    found = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "left long, right long")).collect()}
    groups = [range(1, 41), [100, *range(50, 70)], [80, 81]]
    assert set(found) == {i for g in groups for i in g}
    assert [len({found[i] for i in g}) for g in groups] == [1, 1, 1]
    assert len(set(found.values())) == 3


@pytest.mark.parametrize("stretches", [4000, 2])
def test_repeated_passages(spark, monkeypatch, stretches):
    monkeypatch.setattr(substring_dedup, "PART_STRETCHES", stretches)  # 2: most grams count as common
    rows = documents(80) + [r for r in ODD if r[0] != 903]
    order = sorted(rows, key=lambda r: (r[0] is None, r[0]))
    first, expected = {}, {}
    words = [(i, (t or "").encode().split()) for i, t in order]
    for i, w in words:
        for s in range(len(w) - 49):
            first.setdefault(tuple(w[s:s + 50]), i)
    for i, w in words:
        gone = set()
        for s in range(len(w) - 49):
            if first[tuple(w[s:s + 50])] != i:
                gone.update(range(s, s + 50))
        expected.setdefault(i, []).append((len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    found = {}
    for r in substring_dedup.drop_repeated_passages(frame(spark, rows)).collect():
        found.setdefault(r["doc_id"], []).append((r["n_words"], r["n_removed"], r["kept"]))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    assert sum(v[0][1] for v in found.values()) > 500


def test_text_that_goes_in_circles_has_one_row_for_each_stretch(spark):
    rows = [(i, f"start{i} " + "round and round it goes " * 200) for i in range(3)]
    texts = substring_dedup.texts_of(frame(spark, rows), "doc_id", "text").toArrow()
    every = np.full(1 << 14, ~np.uint64(0))
    stretches = [s for b in substring_dedup._common(every, texts.to_batches()) for s in b.to_pylist()]
    keys = [(s["doc_id"], s["name"], s["other"]) for s in stretches]
    assert len(keys) == len(set(keys)) < 50
    for i, text in rows:  # every place where a passage starts is there once
        starts = [at + k for s in stretches if s["doc_id"] == i for at in s["starts"] for k in range(s["size"])]
        assert sorted(starts) == list(range(len(text.split()) - substring_dedup.PASSAGE_WORDS + 1))


def test_benchmark_texts_with_edits_are_found(spark):
    draw = random.Random(8)
    items = [(i, prose(draw, 30)) for i in range(6)] + [(6, "tiny"), (7, None), (8, "")]
    edited = items[2][1][:60] + "#" + items[2][1][61:100] + items[2][1][103:]
    halves = items[3][1][:len(items[3][1]) // 2]
    rows = [(1, f"{prose(draw, 80)}  {items[0][1].encode().upper().decode()} end"), (2, f"start {edited} {prose(draw, 9)}"), (3, halves),
            (4, items[1][1].replace(" ", " \n ")), (5, f"{items[4][1]} {items[5][1]} TINY")] + ODD
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 100):
        found = decontamination.benchmark_occurrences(frame(spark, rows), bench, block_bytes=block_bytes).collect()
        edits = {(r["doc_id"], r["item_id"]): r["edits"] for r in found}
        assert edits == {(1, 0): 0, (2, 2): 4, (4, 1): 0, (5, 4): 0, (5, 5): 0, (5, 6): 0} and len(found) == len(edits)
    kept = decontamination.drop_contaminated(frame(spark, rows), bench)
    assert {r["doc_id"] for r in kept.collect()} == {3} | {i for i, _ in ODD}


def test_case_of_accented_letters_does_not_count(spark):
    items = [(1, "Où était né l'élève âgé ? À Évry, près d'un théâtre fermé où l'on fêtait Noël"),
             (2, "El niño soñó con un camión añil; después comió piñón, jamón y melón según costumbre"),
             (3, "die große Straße führt über Füssen, ο δρόμος της πόλης είναι μακρύς και στενός")]
    rows = [(i, f"{word(random.Random(i))}  {text.upper()} .") for i, text in items]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_occurrences(frame(spark, rows), bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == [(1, 1, 0), (2, 2, 0), (3, 3, 0)]
    assert decontamination.normal_form(b"\xc3\x89 \xff \xed\xa0\x80") == b"\xc3\xa9 \xff \xed\xa0\x80"


def test_empty_tables(spark):
    none = frame(spark, [])
    bench = spark.createDataFrame([(1, "some text of a benchmark")], "item_id long, text string")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert exact_dedup.drop_exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert substring_dedup.drop_repeated_passages(none).count() == 0
    assert decontamination.benchmark_occurrences(none, bench).count() == 0
    assert decontamination.benchmark_occurrences(frame(spark, ODD), bench.limit(0)).count() == 0
