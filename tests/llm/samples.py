"""Small made-up documents with copies, near copies, shared passages and odd rows."""

import random

SYLLABLES = "ba co di fu ge ha ji lo mu né or pa qui ras st tü".split()
#: Names that operators use inside; documents may have columns of these names too.
CLASHING = "keep_id string, count int, n int, gone_id int, fingerprint int, score string, spans int, label int, fold int"
SCHEMA = f"doc_id long, text string, lang string, {CLASHING}"


def word(draw: random.Random) -> str:
    return "".join(draw.choice(SYLLABLES) for _ in range(draw.choice((1, 2, 2, 3))))


def prose(draw: random.Random, words: int) -> str:
    return " ".join(word(draw) for _ in range(words))


def documents(count: int = 60, seed: int = 5) -> list[tuple[int | None, str | None]]:
    """Texts by id: about a third are copies, near copies or hold a common passage."""
    draw = random.Random(seed)
    passage = prose(draw, 70)
    rows: list[tuple[int | None, str | None]] = []
    for i in range(count):
        text = prose(draw, draw.choice((3, 60, 120, 260)))
        if i % 7 == 1:
            text = rows[-1][1].upper()
        elif i % 7 == 2 and len(rows[-2][1].split()) > 50:
            words = rows[-2][1].split()
            words[draw.randrange(len(words))] = "changed"
            text = " ".join(words)
        elif i % 7 == 4:
            text = f"{text} {passage}\n{prose(draw, 20)}"
        rows.append((i, text))
    return rows


ODD = [(900, None), (901, ""), (902, " \t\n"), (903, "x"), (904, "a b"), (905, None), (None, "no id here"),
       (None, "No ID here"), (906, "long " * 40_000), (907, "y" * 100_000), (903, "x"), (903, "other text"),
       (908, "\x00 \x1c\x85  ß́ \U0001f600")]


def frame(spark, rows):
    """The rows as a table with columns that clash with names used inside."""
    rows = [(i, text, "en", "k", 1, 2, 3, 4, "s", 5, 6, 7) for i, text in rows]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}
