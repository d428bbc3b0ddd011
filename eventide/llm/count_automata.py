"""Phrase counts as weighted acyclic automata.

A path from the start spells a group, such as a language, and then one to three words. The weight of its
last arc is the number of times that the phrase occurs; that of the first arc counts the group's words.
States with the same arcs and weights are one state, so that a common ending is stored once.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

LONGEST = 3


class Phrases(NamedTuple):
    """Phrases of one length: for each a group, its words and a count. Groups and words are labels."""

    group: np.ndarray
    words: tuple[np.ndarray, ...]
    count: np.ndarray


class Automaton(NamedTuple):
    """Arcs by depth. Those of a state lie side by side; `sizes` has their number for each state."""

    labels: pa.Array
    label: list[np.ndarray]
    weight: list[np.ndarray]
    target: list[np.ndarray]
    sizes: list[np.ndarray]


def spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """first[i], first[i] + 1, ... for each i, as many as sizes[i]."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - sizes), sizes)


def _summed(node: np.ndarray, label: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of node and label in order, their summed counts, and for each pair its number among them."""
    width, places = (np.uint64(max(int(n), 1).bit_length()) for n in (label.max(initial=0), len(label)))
    keys = node.astype(np.uint64) << width | label.astype(np.uint64)
    if int(keys.max(initial=0)).bit_length() + int(places) <= 64:
        # Plain sorting is much faster than finding an order, so the places are sorted along.
        keys = np.sort(keys << places | np.arange(len(keys), dtype=np.uint64))
        order = (keys & ((np.uint64(1) << places) - np.uint64(1))).astype(np.int32)
        keys >>= places
    else:
        order = np.argsort(keys)
        keys = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new)
    number = np.empty(len(keys), dtype=np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - 1
    sums = np.add.reduceat(counts[order], first, dtype=np.int64) if len(first) else np.empty(0, dtype=np.int64)
    keys = keys[first]
    return (keys >> width).astype(np.int64), (keys & ((np.uint64(1) << width) - np.uint64(1))).astype(np.int64), sums, number


def build_automata(labels: pa.Array, phrases: list[Phrases], parts: np.ndarray) -> dict[int, Automaton]:
    """Sort the phrases, sum equal ones and build an automaton for each part.

    `phrases` holds those of one, two and three words. `parts` has a number for each of them, in one
    array; phrases with the same first two words must be in the same part.
    """
    order = pc.sort_indices(labels).to_numpy()
    rank = np.empty(len(labels), dtype=np.int32)
    rank[order] = np.arange(len(labels))
    labels = labels.take(pa.array(order))
    length = np.repeat(np.arange(1, LONGEST + 1, dtype=np.int8), [len(p.group) for p in phrases])
    count = np.concatenate([p.count for p in phrases])
    node, label, parent, weight = parts, [], [], []
    chosen = np.arange(len(length), dtype=np.int32)
    for depth in range(LONGEST + 1):
        column = np.concatenate([p.words[depth - 1] if depth else p.group for p in phrases[max(depth - 1, 0) :]])
        own = count[chosen] * (length[chosen] == max(depth, 1))
        above, labelled, sums, number = _summed(node, rank[column], own)
        for columns, values in ((parent, above), (label, labelled), (weight, sums)):
            columns.append(values)
        further = length[chosen] > max(depth, 1) if depth else slice(None)
        chosen, node = chosen[further], number[further]
    found = {}
    begin = [np.flatnonzero(np.diff(parent[0], prepend=-1))]
    for depth in range(1, LONGEST + 1):
        begin.append(np.searchsorted(parent[depth], begin[-1]))
    ends = [np.append(b, len(p))[1:] for b, p in zip(begin, parent, strict=True)]
    for i, part in enumerate(parent[0][begin[0]].tolist()):
        cut = [slice(b[i], e[i]) for b, e in zip(begin, ends, strict=True)]
        above = [parent[d][c] - (begin[d - 1][i] if d else part) for d, c in enumerate(cut)]
        inside = ([column[c] for column, c in zip(columns, cut, strict=True)] for columns in (label, weight))
        found[part] = _minimal(labels, above, *inside)
    return found


def _minimal(labels: pa.Array, parent: list[np.ndarray], label: list[np.ndarray], weight: list[np.ndarray]) -> Automaton:
    """Merge states with the same arcs, from the last words back to the start."""
    used, numbers = np.unique(np.concatenate(label), return_inverse=True)
    label = np.split(numbers, np.cumsum([len(column) for column in label])[:-1])
    state = np.zeros(len(label[-1]), dtype=np.int64)
    out: list[list[np.ndarray]] = [[], [], [], []]
    for depth in range(LONGEST, -1, -1):
        arcs = np.stack([label[depth], weight[depth], state], axis=1)
        states = len(parent[depth - 1]) if depth else 1
        offsets = np.concatenate([[0], np.cumsum(np.bincount(parent[depth], minlength=states))]) * arcs.itemsize * 3
        rows = pa.Array.from_buffers(pa.large_binary(), states, [None, pa.py_buffer(offsets), pa.py_buffer(arcs)])
        rows = rows.dictionary_encode()
        state, kept = rows.indices.to_numpy(), rows.dictionary
        _, ends, data = kept.buffers()
        sizes = np.diff(np.frombuffer(ends, dtype=np.int64)[: len(kept) + 1]) // (arcs.itemsize * 3)
        arcs = np.frombuffer(data or b"", dtype=np.int64, count=3 * int(sizes.sum())).reshape(-1, 3)
        for column, values in zip(out, [*arcs.T, sizes], strict=True):
            column.insert(0, values)
    return Automaton(labels.take(pa.array(used)), *out)


def list_phrases(automaton: Automaton) -> list[Phrases]:
    """The phrases of one, two and three words that have a count."""
    arcs = np.arange(len(automaton.label[0]))
    columns: list[np.ndarray] = []
    found = []
    for depth in range(LONGEST + 1):
        if depth:
            state = automaton.target[depth - 1][arcs]
            sizes = automaton.sizes[depth]
            columns = [np.repeat(column, sizes[state]) for column in columns]
            arcs = spread((np.cumsum(sizes) - sizes)[state], sizes[state])
        columns.append(automaton.label[depth][arcs])
        if depth:
            weight = automaton.weight[depth][arcs]
            group, *words = (column[weight > 0] for column in columns)
            found.append(Phrases(group, tuple(words), weight[weight > 0]))
    return found


def union(automata: list[Automaton]) -> tuple[pa.Array, list[Phrases]]:
    """The phrases of all automata with common labels. Equal ones aren't summed yet."""
    merged = pa.concat_arrays([a.labels for a in automata]).dictionary_encode()
    number = np.split(merged.indices.to_numpy(), np.cumsum([len(a.labels) for a in automata])[:-1])
    lists = [list_phrases(a) for a in automata]
    found = []
    for length in range(LONGEST):
        same = [phrases[length] for phrases in lists]
        group = np.concatenate([n[p.group] for n, p in zip(number, same, strict=True)])
        words = tuple(np.concatenate([n[p.words[k]] for n, p in zip(number, same, strict=True)]) for k in range(length + 1))
        found.append(Phrases(group, words, np.concatenate([p.count for p in same])))
    return merged.dictionary, found


def compose(automaton: Automaton, labels: pa.Array, group: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The count of each asked phrase: follow its labels through the automaton; 0 if a path ends.

    `words` has a column for each word and -1 after the last one. `group` and `words` number `labels`.
    """
    known = pc.index_in(labels, automaton.labels).fill_null(-1).to_numpy(zero_copy_only=False)
    known = np.append(known, -1)
    state, count = np.zeros(len(group), dtype=np.int64), np.zeros(len(group), dtype=np.int64)
    alive = np.ones(len(group), dtype=bool)
    for depth, asked in enumerate([group, *words.T]):
        sizes = automaton.sizes[depth]
        arcs = np.repeat(np.arange(len(sizes)), sizes) << 32 | automaton.label[depth]
        going = np.flatnonzero(alive & (asked >= 0))
        wanted = state[going] << 32 | known[asked[going]]
        at = np.minimum(np.searchsorted(arcs, wanted), max(len(arcs) - 1, 0))
        hit = (arcs[at] == wanted) & (known[asked[going]] >= 0) if len(arcs) else np.zeros(len(going), dtype=bool)
        count[going] = np.where(hit, automaton.weight[depth][at] if len(arcs) else 0, 0)
        state[going[hit]] = automaton.target[depth][at[hit]]
        alive[going[~hit]] = False
    return count


def to_bytes(automaton: Automaton) -> bytes:
    """Arrays one after another, each with as few bytes a number as it needs, compressed. Sorted labels compress well."""
    _, offsets, text = automaton.labels.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64, count=len(automaton.labels) + 1)
    out = []
    for column in (np.diff(offsets), *(column for columns in automaton[1:] for column in columns)):
        kind = np.min_scalar_type(int(column.max(initial=0)))
        out += [struct.pack("<BQ", kind.itemsize, len(column)), column.astype(kind).tobytes()]
    out.append(text.to_pybytes()[: offsets[-1]] if text else b"")
    return zstandard.compress(b"".join(out), 1)


def from_bytes(data: bytes) -> Automaton:
    data = zstandard.decompress(data)
    at, columns = 0, []
    for _ in range(1 + 4 * (LONGEST + 1)):
        width, size = struct.unpack_from("<BQ", data, at)
        columns.append(np.frombuffer(data, dtype=f"<u{width}", count=size, offset=at + 9).astype(np.int32 if width < 4 else np.int64))
        at += 9 + width * size
    offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(columns[0])]))
    labels = pa.Array.from_buffers(pa.large_string(), len(columns[0]), [None, offsets, pa.py_buffer(data[at:])])
    lists = (columns[1 + i * (LONGEST + 1) : 1 + (i + 1) * (LONGEST + 1)] for i in range(4))
    return Automaton(labels, *lists)
