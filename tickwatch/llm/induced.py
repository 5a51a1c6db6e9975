"""Sorting the suffixes of a shard of texts by induction, with queues that move to disk.

A suffix that is larger than the one after it can be placed once that one is,
and the same holds from the other end; only the local minima in between have
to be sorted on their own, and for them the text is first reduced to one
symbol for each piece between two minima. Positions wait in one queue for
each first symbol. All positions that follow from a queue are found at once,
and queues over the memory limit are kept in temporary files until their turn.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

from tickwatch.llm.repeats import RunHashes, mixed

# Bytes of waiting positions that stay in memory.
QUEUE_MEMORY = 64_000_000


class SymbolQueues:
    """First-in, first-out queues of positions, one for each symbol."""

    def __init__(self, symbols: int, memory: int = QUEUE_MEMORY):
        self.waiting: list[list[np.ndarray]] = [[] for _ in range(symbols)]
        self.files: dict[int, object] = {}
        self.memory, self.held = memory, 0

    def put(self, symbol: int, positions: np.ndarray) -> None:
        self.waiting[symbol].append(positions)
        self.held += positions.nbytes
        if self.held > self.memory:
            for other, parts in enumerate(self.waiting):
                if parts:
                    file = self.files.setdefault(other, tempfile.TemporaryFile())
                    np.concatenate(parts).tofile(file)
                    parts.clear()
            self.held = 0

    def take(self, symbol: int) -> np.ndarray:
        parts, self.waiting[symbol] = self.waiting[symbol], []
        self.held -= sum(p.nbytes for p in parts)
        if symbol in self.files:
            with self.files.pop(symbol) as file:
                file.seek(0)
                parts.insert(0, np.fromfile(file, np.int64))
        return np.concatenate(parts) if parts else np.empty(0, np.int64)


class InducedSorter:
    """Sorts the suffixes of ``text``, whole numbers with a single 0 at the end, by their first ``depth`` symbols."""

    def __init__(self, text: np.ndarray, depth: int, memory: int = QUEUE_MEMORY):
        self.text, self.depth, self.memory = text, depth, memory
        self.symbols = int(text.max()) + 1
        # A suffix rises if its first change of symbol is upwards.
        change = np.flatnonzero(text[1:] != text[:-1])
        upwards = text[change] < text[change + 1]
        self.rises = np.r_[np.repeat(upwards, np.diff(np.r_[-1, change])), True]
        self.minima = np.flatnonzero(self.rises[1:] & ~self.rises[:-1]) + 1

    def _follow(self, queues: SymbolQueues, positions: np.ndarray, symbol: int, rising: bool) -> np.ndarray:
        """Queue the positions before these that their order decides; return those of the same symbol."""
        before = positions[positions > 0] - 1
        before = before[self.rises[before] == rising]
        first = self.text[before]
        same = first == symbol
        rest, first = before[~same], first[~same]
        order = np.argsort(first, kind="stable")
        rest, first = rest[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(rest, cuts) if len(rest) else ():
            queues.put(int(self.text[part[0]]), part)
        return before[same]

    def _induce(self, minima: np.ndarray) -> Iterator[np.ndarray]:
        """All suffixes by first symbol, largest symbol first, each group in ascending order."""
        seeds = np.split(minima, np.searchsorted(self.text[minima], np.arange(1, self.symbols)))
        falling, queues = SymbolQueues(self.symbols, self.memory), SymbolQueues(self.symbols, self.memory)
        for symbol in range(self.symbols):
            now = queues.take(symbol)
            while len(now):
                falling.put(symbol, now)
                now = self._follow(queues, now, symbol, rising=False)
            self._follow(queues, seeds[symbol], symbol, rising=False)
        for symbol in reversed(range(self.symbols)):
            now, rising = queues.take(symbol), []
            while len(now):
                rising.append(now)
                now = self._follow(queues, now, symbol, rising=True)
            down = falling.take(symbol)
            self._follow(queues, down[::-1], symbol, rising=True)
            yield np.concatenate([down, np.concatenate(rising)[::-1]]) if rising else down
        yield np.array([len(self.text) - 1])

    def _sorted_minima(self) -> np.ndarray:
        """The local minima in the order of their suffixes."""
        minima = self.minima
        by_symbol = minima[np.argsort(self.text[minima], kind="stable")]
        is_minimum = np.zeros(len(self.text), bool)
        is_minimum[minima] = True
        order = np.concatenate([g[is_minimum[g]] for g in reversed(list(self._induce(by_symbol)))])
        # Equal pieces, up to and including the next minimum, get equal names.
        place = np.searchsorted(minima, order)
        stop = np.r_[minima[1:] + 1, len(self.text)][place]
        piece = mixed(RunHashes(mixed(self.text.astype(np.uint64)))(order, stop)) + (stop - order).astype(np.uint64)
        rank = np.empty(len(minima), np.int64)
        rank[place] = np.cumsum(np.r_[1, piece[1:] != piece[:-1]])
        # Ranks of ever longer rows of pieces; a piece has two symbols at least.
        step = 1
        while rank.max() < len(rank) and 2 * step < self.depth:
            both = rank * (len(rank) + 1)
            both[:-step] += rank[step:]
            order = np.argsort(both, kind="stable")
            rank[order] = np.cumsum(np.r_[1, np.diff(both[order]) != 0])
            step *= 2
        return minima[np.argsort(rank, kind="stable")]

    def groups(self) -> Iterator[np.ndarray]:
        """Sorted suffixes in groups by first symbol, the largest symbol first."""
        return self._induce(self._sorted_minima())


def repeated_windows(parts: list[bytes], window: int, memory: int = QUEUE_MEMORY) -> list[np.ndarray]:
    """For each part, where windows start that also start elsewhere in the parts.

    Windows with an equal window are neighbours among the sorted suffixes.
    """
    sizes = np.array([len(p) for p in parts])
    bounds = np.r_[0, np.cumsum(sizes + 1)]
    data = np.frombuffer(b"\0".join(parts) + b"\0\0", np.uint8).astype(np.int16) + 2
    data[bounds[1:] - 1], data[-1] = 1, 0
    hashes = RunHashes(mixed(data.astype(np.uint64)))
    fits = np.zeros(len(data), bool)
    for start, size in zip(bounds.tolist(), sizes.tolist()):
        fits[start:start + max(0, size - window + 1)] = True
    repeated = np.zeros(len(data), bool)
    for group in InducedSorter(data, window, memory).groups():
        group = group[fits[group]]
        own = hashes(group, group + window)
        same = own[1:] == own[:-1]
        repeated[group[1:][same]] = repeated[group[:-1][same]] = True
    return [np.flatnonzero(repeated[a:b - 1]) for a, b in zip(bounds, bounds[1:])]
