"""Secrets in texts: known formats, and strings whose characters look random.

Strings of one character class are judged by the Shannon entropy of a sliding window. A
step of the window changes two character counts, so the entropy is updated, not summed
anew. An allow-list names well-known harmless strings; what stands beside them is still judged.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import texts_of

#: An assignment of a value of at least 6 characters to a name that speaks of a secret.
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ASSIGNED_MIN = 6
#: Each match has one of these in it; texts without them are not searched.
ASSIGNMENT_HINTS = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
#: Strings long enough for an access key, a hex string or a window.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{20,}")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
#: Character classes: strings of the class, what they must look like as a whole, and the bits
#: per character that look random in a window. Random strings reach about 3.4 (hex), 4.0
#: (mixed) and 3.8 (letters of one case with digits, base32 too). Mixed strings without a digit
#: or without letters of both cases are words or paths; so are letters of one case without a
#: digit among them.
CLASSES = ((re.compile(r"[0-9a-fA-F]{20,}"), re.compile(""), 3.1),
           (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), re.compile(r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"), 3.8),
           (re.compile(r"[a-z0-9]{20,}"), re.compile(r".*[a-z].*[0-9].*[a-z]"), 3.6),
           (re.compile(r"[A-Z0-9]{20,}"), re.compile(r".*[A-Z].*[0-9].*[A-Z]"), 3.5))


def _in_order(characters: str, least: int = 10) -> str:
    """Pattern of the longest run of ``characters`` in order, from the first one on."""
    rest = ""
    for char in reversed(characters[least:]):
        rest = f"(?:{char}{rest})?"
    return characters[:least] + rest


#: Harmless strings: UUIDs, runs of the alphabet or of digits in order, and stated examples, one
#: of them the secret key that the documentation of AWS shows.
ALLOWED = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", f"(?i:{_in_order('abcdefghijklmnopqrstuvwxyz')})",
           r"0123456789", r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", r"(?i:example)")

_BITS = [0.0, *(c * math.log2(c) for c in range(1, WINDOW + 1))]


def random_spans(text: str, threshold: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Maximal stretches covered by windows of at least ``threshold`` bits per character."""
    counts, total, out = Counter(), 0.0, []
    for end, char in enumerate(text, 1):
        counts[char] += 1
        total += _BITS[counts[char]] - _BITS[counts[char] - 1]
        if end > window:
            old = text[end - window - 1]
            counts[old] -= 1
            total += _BITS[counts[old]] - _BITS[counts[old] + 1]
        if end >= window and math.log2(window) - total / window >= threshold:
            if out and end - window <= out[-1][1]:
                out[-1] = (out[-1][0], end)
            else:
                out.append((end - window, end))
    return out


def random_parts(text: str) -> list[tuple[int, int]]:
    """Stretches that look random for the character class of the string they are in."""
    out = []
    for start, end in sorted((m.start() + a, m.start() + b) for pattern, shape, threshold in CLASSES
                             for m in pattern.finditer(text) if shape.match(m[0]) for a, b in random_spans(m[0], threshold)):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_secrets(text: str, allowed: Sequence[re.Pattern]) -> list[tuple[int, int, int]]:
    """Spans (start, place of the kind in KINDS, end) of a text's secrets, in order.

    Random-looking spans are searched in what known formats and allowed strings leave over,
    so neither hides a key that stands next to it.
    """
    spans = []
    low = text.lower()
    if any(hint in low for hint in ASSIGNMENT_HINTS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= ASSIGNED_MIN]
    candidates = list(CANDIDATE.finditer(text))
    for kind, pattern in ((1, ACCESS_KEY), (2, HEX_STRING)):
        spans += [(c.start() + m.start(), kind, c.start() + m.end()) for c in candidates for m in pattern.finditer(c[0])]
    settled = [(start, end) for start, _, end in spans]
    settled += [(c.start() + m.start(), c.start() + m.end()) for c in candidates for p in allowed for m in p.finditer(c[0])]
    settled.sort()
    at = place = 0
    for c in candidates:
        at = max(at, c.start())
        while at < c.end():
            inside = place < len(settled) and settled[place][0] < c.end()
            stop, after = settled[place] if inside else (c.end(), c.end())
            if stop - at >= WINDOW:
                spans += [(at + a, 3, at + b) for a, b in random_parts(text[at:stop])]
            at, place = max(at, after), place + inside
    return sorted(spans)


def _scan(allow_list: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = [re.compile(pattern) for pattern in allow_list]
        for batch in batches:
            found = [find_secrets(x.as_py().decode("utf-8", "replace"), allowed) for x in batch["text"]]
            spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in x] for x in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": pa.array(spans, kind)})
    return run


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 allow_list: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Spans of secrets in every document, in code points, the end not included.

    Kinds: assign, access and hex are known formats; entropy marks strings that look random,
    outside of what a pattern of ``allow_list`` matches. Null and empty texts have no spans; each
    row is judged by itself, so repeated rows and ids do no harm.

    Returns doc_id and spans (kind, start, end), ordered by start and kind.
    """
    return texts_of(docs, id_column, text_column).mapInArrow(
        _scan(allow_list), "doc_id long, spans array<struct<kind string, start long, end long>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts by known format, their digest and all spans as text."""
    found = scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    text = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda x: x["kind"] != "entropy")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
                        F.sha2(text(base).cast("binary"), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
