"""Personal data: known formats against plain patterns, candidates by held-out examples.

All names, numbers and addresses here are made up for the test.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from fareflow.llm import personal_data
from tests.llm.samples import ODD, documents, frame, prose

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def plain_spans(text):
    return sorted((m.start(), list(PLAIN).index(kind), m.end()) for kind, pattern in PLAIN.items()
                  for m in re.finditer(pattern, text or "") if valid(kind, m[0]))


def test_known_formats_equal_plain_patterns(spark):
    draw = random.Random(9)
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1112", "5500000000000004", "1", "12 34", "0000 0000 0000"]
    pieces = ["a.b_c@x.de", "@", "a@b", "a@b.c_d@e.f", ".", "-", " ", "  ", "é", "\U0001f600", "1.2.3.4", "256.1.1.1", "01.002.3.0004", "1.2.3",
              "+1 (017) 555-7713", "+49 30.1234-5678", "+1", "(", "\x00", "\n", "word", "x@y.z.", "%", *cards]
    rows = [(i, "".join(draw.choices(pieces, k=draw.randrange(1, 40)))) for i in range(400)]
    rows += [*documents(20), *ODD, (1000, "y@" * 50_000), (1001, "1.2" * 40_000), (1002, "a@b" + ".c" * 60_000), (1003, "1 " * 60_000),
             (1004, "+1 " * 30_000), (1005, "10.0.0.1 " * 3_000)]
    found = personal_data.find_personal_data(frame(spark, rows)).collect()
    got = sorted((str(r["doc_id"]), [(s["start"], list(PLAIN).index(s["kind"]), s["end"]) for s in r["spans"] if s["kind"] in PLAIN]) for r in found)
    assert got == sorted((str(i), plain_spans(text)) for i, text in rows)
    assert personal_data.find_personal_data(frame(spark, [])).count() == 0


def test_candidates_are_judged_by_what_hints_agree_on(spark):
    draw = random.Random(4)
    names = [f"{a} {b}" for a in ("Anna", "Peter", "Maria", "Zoltan", "Ingrid") for b in ("Kovac", "Lindt", "Moreau", "Okafor")]
    number = lambda form: re.sub("9", lambda m: draw.choice("23456789"), form)
    good = [lambda: f"please call {number('999-999-9999')}", lambda: f"dear {draw.choice(names)}, thanks", lambda: f"contact {draw.choice(names)} now",
            lambda: f"write to jo{number('99')} at mailbox dot com soon"]
    bad = [lambda: f"order {number('9999999999')} shipped", lambda: f"on {draw.choice(('Monday', 'Friday'))} The {draw.choice(('Council', 'Board'))} met",
           lambda: f"the price was {number('9.999.999')} then", lambda: f"Saint {draw.choice(('Helena', 'Moritz'))} of old"]
    rows = [(i, f"{prose(draw, 12)} {draw.choice(good if i % 2 else bad)()} {prose(draw, 12)}") for i in range(600)]
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(frame(spark, rows)).collect()}
    hits = sum(bool(found[i]) for i, _ in rows if i % 2)
    alarms = sum(bool(found[i]) for i, _ in rows if not i % 2)
    assert hits >= 285 and alarms <= 6, (hits, alarms)


def test_reliability_follows_agreement(spark):
    draw = random.Random(2)
    def ballot():
        truth = 1 if draw.random() < 0.3 else -1
        return [truth if draw.random() < right else -truth for right in (0.95, 0.9, 0.9, 0.6)]
    voted = spark.createDataFrame([(ballot(),) for _ in range(6000)], "votes array<int>")
    share, reliability = personal_data.labeler_reliability(voted)
    assert share == pytest.approx(0.3, abs=0.03) and reliability == pytest.approx([0.95, 0.9, 0.9, 0.6], abs=0.03)
    assert personal_data.labeler_reliability(voted.where(F.lit(False))) == (0.5, [])
