"""Byte-pair encoding of many pre-tokens at once on numpy arrays.

All pre-tokens of a batch lie end to end in one symbol array. Each step finds
every sequence's lowest-ranked adjacent pair and merges it in all sequences
at the same time; sequences without a known pair are finished. A merge can
only produce pairs of a higher rank, so the symbols that survive are those of
the usual one-merge-at-a-time procedure.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections import defaultdict
from itertools import chain, count, islice

import numpy as np
import regex

NONE = np.int32(2**31 - 1)
# Words remembered by one Python worker, about 150 MB, before it forgets those that were rare.
REMEMBERED = 700_000

SPACE_AFTER_SPACE = re.compile(r"\s ")
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
BYTE_LEVEL_PATTERN = CONTRACTIONS + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def gather(values: np.ndarray, starts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows at ``places`` of a ragged array end to end, and their sizes; a row ends where the next one starts."""
    sizes = starts[places + 1] - starts[places]
    ends = np.cumsum(sizes)
    return values[np.repeat(starts[places] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], sizes


class PairTable:
    """Rank of a pair of symbols, by two hash tables; the second takes the collisions of the first."""

    BITS = 20

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self.left, self.right = left, right
        self.tables = []
        rest, factor = np.arange(len(left), dtype=np.int32), 0x9E3779B97F4A7C15
        while len(rest):
            table = np.zeros(1 << self.BITS, np.int32)
            slot = self._slot(left[rest], right[rest], factor)
            table[slot] = rest
            placed = table[slot] == rest
            self.tables.append((factor, table))
            rest, factor = rest[~placed], (factor * 0xD1342543DE82EF95 + 2) % 2**64 | 1

    def _slot(self, a, b, factor) -> np.ndarray:
        key = (a.astype(np.uint64) << np.uint64(32)) | b.astype(np.uint64)
        key ^= key >> np.uint64(29)
        return (key * np.uint64(factor)) >> np.uint64(64 - self.BITS)

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = np.full(len(a), NONE, np.int32)
        for factor, table in self.tables:
            rank = table[self._slot(a, b, factor)]
            hit = (self.left[rank] == a) & (self.right[rank] == b)
            found[hit] = rank[hit]
        return found


class ByteBpe:
    """A byte-level BPE vocabulary file in the ``tokenizers`` JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        letters = _byte_characters()
        self.first = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + end] for c in letters], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.pairs = PairTable(np.array([vocab[a] for a, _ in pairs], np.int32),
                               np.array([vocab[b] for _, b in pairs], np.int32))
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("|".join(map(regex.escape, self.special)))
        # Of the two public layouts, one lower-cases and drops white space, the other keeps texts as they are.
        self.folds = bool(spec.get("normalizer"))
        steps = (spec["pre_tokenizer"].get("pretokenizers") or [{}])[0]
        self._split = regex.compile(steps["pattern"]["Regex"] if self.folds else BYTE_LEVEL_PATTERN)
        # Every word met so far has a place; its ids lie in ``_ids`` between its start and the next one.
        self._places: defaultdict[str, int] = defaultdict(count(1).__next__, {"": 0})
        self._ids, self._starts, self._used = np.zeros(0, np.uint32), np.zeros(2, np.int64), np.zeros(1, np.int64)

    def _forget(self) -> None:
        """Keep the words that were used most, a quarter of them at most."""
        floor = np.sort(self._used)[-len(self._used) // 4]
        keep = np.flatnonzero(self._used > floor)
        keep = keep[keep > 0]
        words = list(self._places)
        kept = [words[i] for i in keep.tolist()]
        self._ids, sizes = gather(self._ids, self._starts, keep)
        self._places = defaultdict(count(len(kept) + 1).__next__, {"": 0} | dict(zip(kept, count(1))))
        self._starts, self._used = np.r_[0, 0, np.cumsum(sizes)], np.zeros(len(kept) + 1, np.int64)

    def words(self, text: str) -> list[str]:
        """A text cut at spaces where no pre-token can cross; far fewer distinct strings than texts."""
        if self.folds:
            return text.split(" ")
        if SPACE_AFTER_SPACE.search(text):
            return self.pre_tokens(text)
        return text.replace(" ", "\0 ").split("\0") if "\0" not in text else self.pre_tokens(text)

    def pre_tokens(self, text: str) -> list[str]:
        """The pieces of a text that are encoded on their own; special tokens stay whole."""
        if "<" not in text or not any(s in text for s in self.special):
            return self._plain(text)
        out, at = [], 0
        for m in self._special.finditer(text):
            out += self._plain(text[at:m.start()])
            out.append(m[0])
            at = m.end()
        return out + self._plain(text[at:])

    def _plain(self, text: str) -> list[str]:
        return self._split.findall(self._fold(text) if self.folds else text)

    @staticmethod
    def _fold(text: str) -> str:
        # Letter by letter: a capital sigma at a word's end becomes the usual small one.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words end to end, and how many each word has."""
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols, ends = self.first[data], np.cumsum(sizes)
        symbols[ends - 1] = self.last[data[ends - 1]]
        word = np.repeat(np.arange(len(raw)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            rank = np.r_[self.pairs.ranks(symbols[:-1], symbols[1:]), NONE]
            rank[np.r_[starts[1:] - 1, len(rank) - 1]] = NONE
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(rank)]))
            over = best == NONE
            if over.any():
                done.append((word[over], symbols[over]))
                keep = ~over
                symbols, word, rank, best = symbols[keep], word[keep], rank[keep], best[keep]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == best)
            # In a run such as "aaa" the pairs overlap: every second one is merged.
            new_run = np.r_[True, np.diff(hit) != 1]
            place = np.arange(len(hit))
            hit = hit[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols, word = symbols[keep], word[keep]
        order = np.argsort(np.concatenate([w for w, _ in done]), kind="stable")
        return (np.concatenate([s for _, s in done])[order],
                np.bincount(np.concatenate([w for w, _ in done]), minlength=len(raw)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit numbers."""
        if len(self._places) > REMEMBERED:
            self._forget()
        known, pieces = len(self._places), [self.words(t) for t in texts]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        # Looking a word up gives a new one the next place.
        places = np.fromiter(map(self._places.__getitem__, chain.from_iterable(pieces)), np.int64, int(sizes.sum()))
        if new := len(self._places) - known:
            self._learn(list(islice(reversed(self._places), new))[::-1])
        self._used += np.bincount(places, minlength=len(self._used))
        ids, counts = gather(self._ids, self._starts, places)
        data = ids.astype("<u4", copy=False).tobytes()
        ends = (4 * np.r_[0, np.cumsum(counts)][np.r_[0, np.cumsum(sizes)]]).tolist()
        return [data[a:b] for a, b in zip(ends, ends[1:])]

    def _learn(self, words: list[str]) -> None:
        """Append the ids of words that were just given their places."""
        parts = self._parts(words)
        # Special tokens come first, since they are not merged from bytes.
        own = defaultdict(count(len(self.special)).__next__, zip(self.special, count()))
        places = np.fromiter(map(own.__getitem__, chain.from_iterable(parts)), np.int64)
        ids, sizes = np.fromiter(self.special.values(), np.int32, len(self.special)), np.ones(len(self.special), int)
        if plain := list(islice(own, len(self.special), None)):
            merged, counts = self.merge(plain)
            ids, sizes = np.r_[ids, merged], np.r_[sizes, counts]
        ids, sizes = gather(ids, np.r_[0, np.cumsum(sizes)], places)
        ends = np.r_[0, np.cumsum(sizes)][np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))]
        self._starts = np.r_[self._starts, self._starts[-1] + ends]
        self._ids = np.r_[self._ids, ids.astype(np.uint32)]
        self._used = np.r_[self._used, np.zeros(len(words), np.int64)]

    def _parts(self, words: list[str]) -> list[tuple[str, ...] | list[str]]:
        """Each word's pre-tokens. Plain words, with or without a full stop or comma, skip the pattern."""
        if self.folds:
            # Folding letter by letter and joining with spaces commute, so all words are folded in one call.
            folded = self._fold(" ".join(words)).split(" ")
        else:
            folded = words
        out = []
        for word, text in zip(words, folded):
            if text.isalpha() or text[:1] == " " and text[1:].isalpha():
                out.append((text,))
            elif text[-1] in ".," and (text[:-1].isalpha() or text[:1] == " " and text[1:-1].isalpha()):
                out.append((text[:-1], text[-1]))
            else:
                out.append(self.pre_tokens(word))
        return out


@functools.lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The vocabulary at ``path``, read once per Python process."""
    return ByteBpe(path)
