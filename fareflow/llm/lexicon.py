"""A minimal acyclic transducer from words to lists of ids, in one memory-mapped file.

Words share their beginnings and their endings. Each edge carries an output, and the
outputs along a word sum up to its number, which gives its ids.
"""

from __future__ import annotations

import mmap
import struct
from collections.abc import Iterable
from functools import cached_property

import numpy as np

#: An edge: 9 bits label, last edge of its state, end of a word, 26 bits output, 27 bits target.
_LAST, _ENDS, _OUT, _TO = 9, 10, 11, 37
_OUT_MASK = (1 << 26) - 1
_HEADER = struct.Struct("<4Q")


class _State:
    __slots__ = ("edges", "ends", "words", "place")

    def __init__(self):
        self.edges: dict[int, _State] = {}
        self.ends, self.words, self.place = False, 0, 0


def _minimal(words: Iterable[bytes]) -> _State:
    """Build the automaton from sorted words, merging equal states as soon as they are complete."""
    root, known, path, last = _State(), {}, [], b""

    def settle(depth: int) -> None:
        while len(path) > depth:
            parent, label = path.pop()
            state = parent.edges[label]
            state.words = state.ends + sum(s.words for s in state.edges.values())
            parent.edges[label] = known.setdefault((state.ends, *((b, id(s)) for b, s in state.edges.items())), state)

    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        settle(shared)
        state = path[-1][0].edges[path[-1][1]] if path else root
        for label in word[shared:]:
            path.append((state, label))
            state.edges[label] = state = _State()
        state.ends, last = True, word
    settle(0)
    return root


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The file for words (not empty) and their ids."""
    words = sorted(entries)
    root = _minimal(words)
    order, seen = [root], {id(root)}
    for state in order:  # grows while it is read
        for target in state.edges.values():
            if id(target) not in seen:
                seen.add(id(target))
                order.append(target)
    place = 1
    for state in order:
        state.place = place if state.edges else 0
        place += len(state.edges)
    edges = [256 | 1 << _LAST]  # where states without edges point: no byte has this label
    for state in order:
        before = int(state.ends)
        for n, (label, target) in enumerate(state.edges.items(), 1):
            edges.append(label | (n == len(state.edges)) << _LAST | target.ends << _ENDS
                         | before << _OUT | target.place << _TO)
            before += target.words
    bounds = np.cumsum([0, *(len(entries[w]) for w in words)]).astype("<u4")
    ids = np.fromiter((i for w in words for i in entries[w]), "<i4")
    return b"".join([_HEADER.pack(len(edges), len(words), len(ids), order[0].place),
                     np.array(edges, "<u8").tobytes(), bounds.tobytes(), ids.tobytes()])


class Lexicon:
    """Looks up words in a compiled file, of which only the pages in use take memory."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            view = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        edges, words, ids, self.root = _HEADER.unpack(view[:_HEADER.size])
        at = _HEADER.size
        self.edges = view[at:at + 8 * edges].cast("Q")
        at += 8 * edges
        self.bounds = view[at:at + 4 * (words + 1)].cast("I")
        at += 4 * (words + 1)
        self.ids = view[at:at + 4 * ids]

    @cached_property
    def keys(self) -> np.ndarray:
        """State and label of each edge as one number, which ascends along the file."""
        edges = np.frombuffer(self.edges, "<u8").astype(np.int64)
        starts = np.append(True, edges[:-1] >> _LAST & 1 > 0)
        return np.maximum.accumulate(np.where(starts, np.arange(len(edges)), 0)) << _LAST | edges & 511

    def find(self, word: bytes) -> bytes | None:
        """Ids of a word as 32-bit integers, or None if the lexicon lacks it."""
        return self.find_all([word])[0]

    def find_all(self, words: list[bytes]) -> list[bytes | None]:
        """What ``find`` gives for each word; all words take each step through the automaton together."""
        edges, data = np.frombuffer(self.edges, "<i8"), np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letter, left = np.cumsum(lengths) - lengths, lengths
        word, found = np.arange(len(words)), [None] * len(words)
        at, number = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        on = left > 0
        while on.any():
            word, letter, left, at, number = (x[on] for x in (word, letter, left, at, number))
            wanted = at << _LAST | data[letter]
            place = np.minimum(np.searchsorted(self.keys, wanted), len(edges) - 1)
            edge, on = edges[place], self.keys[place] == wanted
            at, number, letter, left = edge >> _TO, number + (edge >> _OUT & _OUT_MASK), letter + 1, left - 1
            ends = on & (left == 0) & (edge >> _ENDS & 1 > 0)
            for w, n in zip(word[ends].tolist(), number[ends].tolist()):
                found[w] = bytes(self.ids[4 * self.bounds[n]:4 * self.bounds[n + 1]])
            on &= left > 0
        return found
