"""Secrets in texts: fixed patterns, and a conditional random field for what they miss.

The patterns find assignments of passwords and tokens, access keys and long
hexadecimal strings. Their finds in a bounded sample teach a linear-chain
conditional random field, which tags each token as the beginning of a secret,
inside one, or outside. It looks at the token's shape, at the words beside it
and at the kind of file, so it also recognises a secret whose form or name no
pattern lists.

Nearly every token is certain to be outside. A stretch of tokens can only be
tagged if it gains more than it costs, and running sums of an upper bound tell
where that is impossible. Only the rest is decoded, with the same result as
decoding the whole text.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.rows import map_texts, slices, unit_interval
from tickwatch.sources.tables import read_table

ASSIGN, ACCESS, HEX, TAGGED = "assign", "access", "hex", "tagged"
KINDS = (ASSIGN, ACCESS, HEX, TAGGED)
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
# Without one of these a text has no assignment; looking for them first is much faster.
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_DIGITS = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED = 6

# Documents whose tokens the field is learned from, about; and at most so many windows of them, half with a secret.
FIT_ROWS = 20_000
FIT_WINDOWS = 3_000
# Tokens on either side of a secret in such a window.
AROUND = 5
# Features in fewer windows are not learned.
LEAST_SEEN = 4
STEPS = 80
# Tokens whose scores a Python worker remembers, about 150 MB, before it starts afresh.
REMEMBERED = 500_000

PLAIN = ("word",)
TOKEN = re.compile(r"\S+")
MARKS = "\"'`,;:.!?()[]{}<>*#%&$|"

OUTSIDE, BEGIN, INSIDE = range(3)
SPANS = "array<struct<kind: string, start: int, end: int>>"


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the patterns' finds by start, then kind in the order of ``KINDS``."""
    found = []
    data = text.encode().lower()
    if any(name in data for name in NAMES):
        found += [(m.start(), m.end(), ASSIGN) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(*m.span(), ACCESS) for m in ACCESS_KEY.finditer(text)]
    found += [(*m.span(), HEX) for m in HEX_DIGITS.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def shape(word: str) -> tuple[str, ...]:
    """What a token looks like, whatever its letters: its length, its kinds of characters, and how they mix."""
    core = word.strip(MARKS)
    if not core:
        return ("mark " + word[:2],)
    if core.isalpha() and (core.islower() or core[1:].islower() or len(core) == 1):
        return PLAIN
    digits = sum(c.isdigit() for c in core)
    kinds = "".join(k for k, has in (("a", core.upper() != core), ("A", core.lower() != core), ("0", digits > 0),
                                     ("-", not core.isalnum())) if has)
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(core, core[1:]))
    size = min(len(core), 64).bit_length()
    return (f"size {size}", f"kinds {kinds}", f"size {size} kinds {kinds}",
            f"turns {min(8, 10 * turns // len(core))} size {size}", "quoted" if word[0] in "\"'`" else "bare")


def name_of(word: str) -> str:
    """A token as a name for what follows or precedes it: in lower case without marks, or the marks alone."""
    return word.strip(MARKS).lower()[:20] or word[:2]


def file_features(text: str) -> tuple[str, ...]:
    """The kind of file, by how common marks of program code and of markup are."""
    share = len(text) + 1
    return (f"code {min(4, sum(map(text.count, '={};')) * 400 // share)}",
            f"markup {min(4, sum(map(text.count, '<>|')) * 400 // share)}")


def token_features(words: list[str], i: int, file: tuple[str, ...]) -> list[str]:
    """All features of token ``i``, each with a letter for where it comes from."""
    return [*("s" + x for x in shape(words[i])), "n" + name_of(words[i]), *("f" + x for x in file),
            "p" + (name_of(words[i - 1]) if i else ""), "x" + (name_of(words[i + 1]) if i + 1 < len(words) else "")]


def tagged_window(text: str) -> tuple[bool, list[list[str]], list[int]] | None:
    """A window of the text to learn from: whether it has a secret, and each token's features and tag.

    It lies around the first secret that the patterns find, or else around the longest token.
    """
    tokens = [m.span() for m in TOKEN.finditer(text)]
    if not tokens:
        return None
    words = [text[a:b] for a, b in tokens]
    tags, last = [OUTSIDE] * len(tokens), -1
    i = 0
    for start, end, _ in pattern_spans(text):
        while tokens[i][1] <= start:
            i += 1
        for j in range(i, len(tokens)):
            if tokens[j][0] >= end:
                break
            if tags[j] == OUTSIDE:
                tags[j] = INSIDE if start < last else BEGIN if j == i else INSIDE
        last = max(last, end)
    secret = any(tags)
    at = tags.index(BEGIN) if secret else max(range(len(words)), key=lambda j: len(words[j]))
    after = at + 1
    while after < len(tags) and tags[after] == INSIDE and after < at + 3 * AROUND:
        after += 1
    file, part = file_features(text), range(max(0, at - AROUND), min(len(words), after + AROUND))
    return secret, [token_features(words, j, file) for j in part], [tags[j] for j in part]


class SecretField:
    """A linear-chain conditional random field over the tags outside, begin and inside.

    ``weights`` gives each feature's scores for begin and inside, and
    ``moves`` the scores of a tag after another, all against staying outside.
    """

    def __init__(self, weights: dict[str, tuple[float, float]], moves: np.ndarray):
        self.weights, self.moves = weights, moves
        self._names = {f[1:] for f in weights if f[0] in "npx"}
        self._forget()

    def __getstate__(self):
        return self.weights, self.moves

    def __setstate__(self, state):
        self.__init__(*state)

    @classmethod
    def fit(cls, windows: list[tuple[list[list[str]], list[int]]]) -> "SecretField":
        """The field with the greatest penalised likelihood of the windows' tags, by gradient steps."""
        seen = Counter(f for features, _ in windows for f in {x for token in features for x in token})
        names = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n >= LEAST_SEEN))}
        count, longest = len(windows), max(len(tags) for _, tags in windows)
        real, truth = np.zeros((count, longest), bool), np.zeros((count, longest), np.int64)
        feature, token = [], []
        for w, (features, tags) in enumerate(windows):
            real[w, :len(tags)], truth[w, :len(tags)] = True, tags
            for t, own in enumerate(features):
                known = [names[f] for f in own if f in names]
                feature += known
                token += [w * longest + t] * len(known)
        feature, token = np.array(feature, np.int64), np.array(token, np.int64)
        gold = np.eye(3)[truth] * real[:, :, None]
        allowed = np.array([[1, 1, 0], [1, 1, 1], [1, 1, 1]], float)
        pairs = np.einsum("wti,wtj->ij", gold[:, :-1], gold[:, 1:])
        weights, moves = np.zeros((len(names), 3)), np.zeros((3, 3))
        speed = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
        for _ in range(STEPS):
            scores = np.stack([np.bincount(token, weights[feature, k], count * longest) for k in range(3)], axis=1)
            emit = np.exp(np.clip(scores, -30, 30)).reshape(count, longest, 3)
            emit[~real] = 1
            step = np.exp(moves) * allowed
            ahead, back = np.empty_like(emit), np.ones_like(emit)
            ahead[:, 0] = emit[:, 0] * [1, 1, 0]
            ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
            for t in range(1, longest):
                # Past its end a window keeps its last tag.
                ahead[:, t] = np.where(real[:, t, None], ahead[:, t - 1] @ step * emit[:, t], ahead[:, t - 1])
                ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
            for t in range(longest - 1, 0, -1):
                back[:, t - 1] = np.where(real[:, t, None], (back[:, t] * emit[:, t]) @ step.T, back[:, t])
                back[:, t - 1] /= back[:, t - 1].sum(axis=1, keepdims=True)
            likely = ahead * back
            likely = likely / likely.sum(axis=2, keepdims=True) * real[:, :, None]
            both = ahead[:, :-1, :, None] * step * (emit * back)[:, 1:, None, :] * real[:, 1:, None, None]
            both /= np.maximum(both.sum(axis=(2, 3), keepdims=True), 1e-300)
            wrong = (gold - likely).reshape(-1, 3)[token]
            slopes = [np.stack([np.bincount(feature, wrong[:, k], len(names)) for k in range(3)], axis=1) - weights,
                      pairs - both.sum(axis=(0, 1)) - moves]
            for values, slope, square in zip((weights, moves), slopes, speed):
                square += slope * slope
                values += 0.5 * slope / np.sqrt(square)
        moves = np.where(allowed > 0, moves - moves[0, 0], -np.inf)
        against = weights[:, 1:] - weights[:, :1]
        return cls({f: tuple(against[i].tolist()) for f, i in names.items()}, moves)

    def _forget(self) -> None:
        # Per token: begin and inside for itself, for the token after it and for the one before it.
        self._scores = array("d", [-1e6, -1e6, *self._sum(["p"]), *self._sum(["x"])])
        self._place, self._plain = {"": 0}, {}

    def _sum(self, features: list[str]) -> tuple[float, float]:
        found = [self.weights[f] for f in features if f in self.weights]
        return sum(x for x, _ in found), sum(x for _, x in found)

    def _learn(self, word: str) -> int:
        """The place of a new token's scores; ordinary words without a weight of their own share one."""
        name, form = name_of(word), shape(word)
        ordinary = len(form) == 1 and name not in self._names
        place = self._plain.get(form) if ordinary else None
        if place is None:
            place = len(self._scores) // 6
            self._scores.extend((*self._sum([*("s" + x for x in form), "n" + name]), *self._sum(["p" + name]),
                                 *self._sum(["x" + name])))
            if ordinary:
                self._plain[form] = place
        if len(word) <= 64:
            self._place[word] = place
        return place

    def secrets(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """The (start, end) of every stretch of tokens tagged as a secret, for each text."""
        if len(self._place) > REMEMBERED:
            self._forget()
        get, words, sizes = self._place.get, [""], []
        for text in texts:
            own = text.split()
            sizes.append(len(own) + 1)
            words += own
            words.append("")
        places = np.array([p if (p := get(w)) is not None else self._learn(w) for w in words])
        scores = np.frombuffer(self._scores).reshape(-1, 6)[places]
        total = scores[:, :2].copy()
        total[1:] += scores[:-1, 2:4]
        total[:-1] += scores[1:, 4:]
        files = np.array([self._sum(["f" + x for x in file_features(t)]) for t in texts]).reshape(-1, 2)
        total[1:] += np.repeat(files, sizes, axis=0)
        first, out = np.cumsum([1, *sizes]), [[] for _ in texts]
        for a, b in self._open_stretches(total):
            tags = self._decode(total[a:b].tolist())
            if any(tags):
                i = int(np.searchsorted(first, a, "right")) - 1
                out[i].append((a - int(first[i]), tags))
        return [self._spans(text, found) if found else [] for text, found in zip(texts, out)]

    def _open_stretches(self, total: np.ndarray) -> list[list[int]]:
        """Stretches of tokens that the best tagging may put inside a secret; all others are outside."""
        enter = self.moves[:, 1:].max(axis=0)
        gain = np.cumsum((total + enter).max(axis=1) + max(0.0, self.moves[1:, 0].max()))
        most = np.maximum.accumulate(gain[::-1])[::-1] - np.minimum.accumulate(np.r_[0, gain[:-1]])
        maybe = np.r_[False, most > 0, False]
        return np.flatnonzero(maybe[1:] != maybe[:-1]).reshape(-1, 2).tolist()

    def _decode(self, scores: list[list[float]]) -> list[int]:
        """The best tags of a stretch that lies between tokens outside, by dynamic programming."""
        (oo, ob, _), (bo, bb, bi), (io, ib, ii) = self.moves.tolist()
        o, b, i, steps = 0.0, -np.inf, -np.inf, []
        for begin, inside in scores:
            from_o = max((o + oo, 0), (b + bo, 1), (i + io, 2))
            from_b = max((o + ob, 0), (b + bb, 1), (i + ib, 2))
            from_i = max((b + bi, 1), (i + ii, 2))
            steps.append((from_o[1], from_b[1], from_i[1]))
            o, b, i = from_o[0], from_b[0] + begin, from_i[0] + inside
        tag, tags = max((o + oo, 0), (b + bo, 1), (i + io, 2))[1], []
        for step in reversed(steps):
            tags.append(tag)
            tag = step[tag]
        return tags[::-1]

    @staticmethod
    def _spans(text: str, found: list[tuple[int, list[int]]]) -> list[tuple[int, int]]:
        """Where the tagged tokens stand, without the marks around them."""
        tokens, spans = [m.span() for m in TOKEN.finditer(text)], []
        for at, tags in found:
            for j, tag in enumerate(tags, at):
                if tag == BEGIN:
                    spans.append(tokens[j])
                elif tag == INSIDE:
                    spans[-1] = spans[-1][0], tokens[j][1]
        trimmed = [(b - len(text[a:b].lstrip(MARKS)), a + len(text[a:b].rstrip(MARKS))) for a, b in spans]
        return [(a, b) for a, b in trimmed if a < b]


def fit_field(docs: DataFrame, fit_rows: int = FIT_ROWS, windows: int = FIT_WINDOWS) -> SecretField | None:
    """A field that has learned the patterns' finds in about ``fit_rows`` rows of ``docs`` (doc_id, text).

    At most ``windows`` short windows of features reach the driver. Without any secret there is no field.
    """
    share = min(1.0, fit_rows / max(docs.count(), 1))
    draw = unit_interval(F.col("doc_id"), F.col("text"))

    def cut(batches):
        from tickwatch.llm.secrets import tagged_window

        for _, texts in slices(batches):
            found = [w for w in map(tagged_window, texts) if w]
            kinds = pa.bool_(), pa.list_(pa.list_(pa.string())), pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * 3, kinds)],
                                             ["secret", "features", "tags"])

    place = F.row_number().over(Window.partitionBy("secret").orderBy(F.xxhash64("features"), "features"))
    learned = (map_texts(docs.filter(draw < share).select("text"), cut,
                         "secret boolean, features array<array<string>>, tags array<int>")
               .withColumn("place", place).filter(F.col("place") <= windows // 2).collect())
    if not any(w["secret"] for w in learned):
        return None
    return SecretField.fit([(w["features"], w["tags"]) for w in learned])


def find_secrets(docs: DataFrame, field: SecretField | None = None) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text).

    ``spans`` lists kind, start and end (exclusive) in characters, by start and
    then kind: all finds of the patterns, and as ``tagged`` what ``field`` finds
    where no pattern does. A null or empty text has no spans. Null ids and
    repeated rows give one row per input row, an empty table gives none, and
    other columns are ignored.
    """

    def scan(batches):
        from tickwatch.llm.secrets import KINDS, SPANS, TAGGED, pattern_spans

        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for rows, texts in slices(batches):
            more, out = field.secrets(texts) if field else [[]] * len(texts), []
            for text, tagged in zip(texts, more):
                spans = pattern_spans(text)
                new = [(a, b, TAGGED) for a, b in tagged if all(b <= s or a >= e for s, e, _ in spans)]
                if new:
                    spans = sorted(spans + new, key=lambda s: (s[0], KINDS.index(s[2])))
                out.append([{"kind": k, "start": a, "end": b} for a, b, k in spans])
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(out, kind)], ["doc_id", "spans"])

    return map_texts(docs.select("doc_id", "text"), scan, f"doc_id bigint, spans {SPANS}")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the ``documents`` table, with the number of each pattern's finds and their digest."""
    docs = read_table(spark, folder, "documents")
    base = F.filter("spans", lambda s: s["kind"] != TAGGED)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs, fit_field(docs)).select(
        "doc_id", *map(number, (ASSIGN, ACCESS, HEX)), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
