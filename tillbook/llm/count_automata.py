"""Weighted acyclic automata that hold how often phrases occur.

Each arc reads a word and gives the count of the phrase read so far. Phrases that begin alike share their first states,
and states from which the same words and counts follow are one state. A word is a 64-bit number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard

from tillbook.llm.hashed_words import mixed

#: Phrases as the levels of a tree, sorted: for each level the place of the parent in the level above, the word, the count.
Levels = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass
class CountAutomaton:
    """``starts`` has the first arc of each state, the start state first; state ``len(starts) - 1`` has none."""

    starts: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    targets: np.ndarray

    def to_bytes(self) -> bytes:
        words, which = np.unique(self.words, return_inverse=True)
        parts = (self.starts.astype("<u4"), words.astype("<u8"), which.astype("<u4"), self.counts.astype("<i8"), self.targets.astype("<u4"))
        sizes = np.array([len(p) for p in parts], "<u4").tobytes()
        return sizes + zstandard.compress(b"".join(p.view(np.uint8).reshape(len(p), p.itemsize).T.tobytes() for p in parts), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        raw, at, out = np.frombuffer(zstandard.decompress(data[20:]), np.uint8), 0, []
        for n, kind in zip(np.frombuffer(data[:20], "<u4").tolist(), ("<u4", "<u8", "<u4", "<i8", "<u4")):
            width = np.dtype(kind).itemsize
            out.append(np.ascontiguousarray(raw[at:at + n * width].reshape(width, n).T).view(kind).reshape(n))
            at += n * width
        starts, words, which, counts, targets = out
        return cls(starts.astype(np.int64), words[which], counts, targets.astype(np.int64))


def _level(parents: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One level from arcs in any order; equal ones are summed. Also says which place each arc got."""
    known, which = np.unique(words, return_inverse=True)
    keys, place = np.unique(parents.astype(np.int64) << 32 | which, return_inverse=True)
    return keys >> 32, known[keys & 0xFFFFFFFF], np.bincount(place, counts, len(keys)).astype(np.int64), place


def counted(words: np.ndarray, lengths: np.ndarray) -> Levels:
    """All phrases of one text: from each place the next 1, 2, ... words, up to ``lengths``, which is 0 where none begins."""
    levels, begins, parents = [], np.flatnonzero(lengths), 0
    while len(begins):
        parents = np.broadcast_to(parents, len(begins))
        *level, place = _level(parents, words[begins + len(levels)], np.ones(len(begins)))
        levels.append(tuple(level))
        longer = lengths[begins] > len(levels)
        begins, parents = begins[longer], place[longer]
    return levels


def united(automata: list[CountAutomaton]) -> Levels:
    """The phrases of all automata, with the sums of their counts. All are walked at once, a word at a time."""
    first_arc = np.cumsum([0, *(len(a.words) for a in automata)])
    first_state = np.cumsum([0, *(len(a.starts) for a in automata)])
    starts = np.concatenate([a.starts + s for a, s in zip(automata, first_arc)])
    words, counts = np.concatenate([a.words for a in automata]), np.concatenate([a.counts for a in automata])
    targets = np.concatenate([a.targets + s for a, s in zip(automata, first_state)])
    ends = np.append(starts[1:], len(words))
    states, parents, levels = first_state[:-1], np.zeros(len(automata), np.int64), []
    while True:
        n = ends[states] - starts[states]
        arcs = np.repeat(starts[states] - np.cumsum(n) + n, n) + np.arange(n.sum())
        if not len(arcs):
            return levels
        *level, parents = _level(np.repeat(parents, n), words[arcs], counts[arcs])
        levels.append(tuple(level))
        states = targets[arcs]


def minimal(levels: Levels) -> CountAutomaton:
    """The smallest automaton with these phrases; states are compared by a hash of what follows them."""
    below, states, arcs = np.empty(0, np.uint64), [], []
    for depth in range(len(levels) - 1, -1, -1):
        parents, words, counts = levels[depth]
        follows = np.zeros(len(parents), np.uint64)
        follows[:len(below)] = below
        arc = mixed(words + mixed(counts.astype(np.uint64) + mixed(follows + np.uint64(1))))
        begins = np.flatnonzero(np.concatenate(([True], parents[1:] != parents[:-1])))
        below = np.zeros(len(levels[depth - 1][0]) if depth else 1, np.uint64)
        below[parents[begins]] = np.maximum(np.add.reduceat(arc, begins), np.uint64(1))
        states.append((below[parents[begins]], begins + sum(len(a[0]) for a in arcs), np.diff(begins, append=len(parents))))
        arcs.append((words, counts, follows))
    if not levels:
        return CountAutomaton(np.zeros(1, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    names, begins, sizes = map(np.concatenate, zip(*states[::-1]))  # the start state comes first
    words, counts, follows = map(np.concatenate, zip(*arcs))
    names, first = np.unique(names, return_index=True)
    order = np.argsort(first)
    number = np.empty(len(names), np.int64)
    number[order] = np.arange(len(names))
    begins, sizes = begins[first[order]], sizes[first[order]]
    starts = np.cumsum(sizes) - sizes
    kept = np.repeat(begins - starts, sizes) + np.arange(sizes.sum())
    at = np.minimum(np.searchsorted(names, follows[kept]), len(names) - 1)
    targets = np.where(follows[kept] == 0, len(names), number[at])
    return CountAutomaton(np.append(starts, len(kept)), words[kept], counts[kept], targets)


def frequent(levels: Levels, least: int) -> Levels:
    """Only phrases that occur ``least`` times, and what leads to them."""
    out, keep = [], [counts >= least for _, _, counts in levels]
    for depth in range(len(levels) - 1, 0, -1):
        keep[depth - 1][levels[depth][0][keep[depth]]] = True
    number = np.zeros(1, np.int64)
    for (parents, words, counts), kept in zip(levels, keep):
        if not kept.any():
            break
        out.append((number[parents[kept]], words[kept], counts[kept]))
        number = np.cumsum(kept) - 1
    return out


def phrases(levels: Levels) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length: the phrases as rows of words, and their counts."""
    out, above = [], np.empty((1, 0), np.uint64)
    for parents, words, counts in levels:
        above = np.column_stack((above[parents], words))
        out.append((above, counts))
    return out


def composed(asked: np.ndarray, automaton: CountAutomaton) -> np.ndarray:
    """The count of each phrase (rows of words, zeros behind the last one); 0 for one that the automaton lacks.

    The phrases are walked together, from state to state; what begins alike is looked up once.
    """
    def name(states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return mixed(words + mixed(states.astype(np.uint64) + np.uint64(1)))

    found = np.zeros(len(asked), np.int64)
    if not len(automaton.words):
        return found
    sources = np.repeat(np.arange(len(automaton.starts)), np.diff(automaton.starts, append=len(automaton.words)))
    arcs = name(sources, automaton.words)
    order = np.argsort(arcs)
    arcs = arcs[order]
    states, going = np.zeros(len(asked), np.int64), np.arange(len(asked))
    for words in asked.T:
        going = going[words[going] != 0]
        steps, which = np.unique(name(states[going], words[going]), return_inverse=True)
        at = np.minimum(np.searchsorted(arcs, steps), len(arcs) - 1)
        there = (arcs[at] == steps)[which]
        found[going] = 0
        going, arc = going[there], order[at][which[there]]
        found[going], states[going] = automaton.counts[arc], automaton.targets[arc]
    return found
