"""Each corpus operator against a plain model on small texts made up for the test."""

import collections
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tickwatch.llm import (bpe, components, fuzzy, induced, language, mixing, packing, phrases, quality, repeats,
                           simhash, substrings, syncmers, token_counts, toxicity)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(None, "a row without an id"), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "é 日本 " * 40),
       (6, "same line\n" * 30), (6, "same line\n" * 30), (7, "long " * 30_000)]


def some_texts(seed, n=60):
    rng = random.Random(seed)
    shared = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(20, 90))) for _ in range(6)]
    return [(100 + i, " ".join(rng.choice(shared) if rng.random() < 0.4 else f"w{rng.randint(0, 999)}"
                               for _ in range(rng.randint(0, 9)))) for i in range(n)]


def by_row(rows, *columns):
    return sorted((tuple(r[c] for c in columns) for r in rows), key=repr)


def covered(items, size):
    """How many items of each sequence lie in a window that occurs twice or more."""
    seen = collections.Counter(tuple(s[i:i + size]) for s in items for i in range(len(s) - size + 1))
    return [len({j for i in range(len(s) - size + 1) if seen[tuple(s[i:i + size])] > 1 for j in range(i, i + size)})
            for s in items]


@pytest.fixture(params=["few", "many"])
def surroundings(request, monkeypatch):
    """With "many", every anchor with two different stretches counts as too common for one shard."""
    if request.param == "many":
        monkeypatch.setattr(repeats, "COMMON_SAMPLE", 1)
        monkeypatch.setattr(repeats, "COMMON_STRETCHES", 2)


def test_shared_passages(documents, surroundings):
    rows = some_texts(1) + ODD
    split = [WORDS.findall(t or "") for _, t in rows]
    want = sorted(((i, len(w), n) for (i, _), w, n in zip(rows, split, covered(split, 35))), key=repr)
    got = phrases.remove_repeated_passages(documents(rows)).selectExpr("row.doc_id", "n_words", "n_removed").collect()
    assert by_row(got, "doc_id", "n_words", "n_removed") == want


def test_repeated_strings(documents, surroundings):
    rows = some_texts(2) + ODD[:-1]
    data = [(t or "").encode() for _, t in rows]
    want = sorted(((i, len(d), n) for (i, _), d, n in zip(rows, data, covered(data, 60))), key=repr)
    got = (substrings.remove_repeated_strings(documents(rows), window=60)
           .selectExpr("row.doc_id", "n_bytes", "n_removed").collect())
    assert by_row(got, "doc_id", "n_bytes", "n_removed") == want


@pytest.mark.parametrize("batch_rows", [1, 7, 400])
def test_shards_stay_small_whatever_the_batches(monkeypatch, batch_rows):
    monkeypatch.setattr(repeats, "SHARD_UNITS", 1_000)
    rng = random.Random(12)
    rows = sorted((rng.randint(0, 60), i, None if i % 9 == 0 else b"x" * rng.randint(0, 60)) for i in range(400))
    table = pa.table({"anchor": [r[0] for r in rows], "text_key": [r[1] for r in rows],
                      "part": pa.array([r[2] for r in rows], pa.binary())})
    shards = list(repeats.whole_anchors(table.to_batches(batch_rows)))
    sizes = collections.Counter()
    for anchor, _, part in rows:
        sizes[anchor] += len(part or b"") + repeats.ROW_BYTES
    assert pa.concat_tables(shards).equals(table)
    held = [sorted(set(s["anchor"].to_pylist())) for s in shards]
    assert sorted(sum(held, [])) == sorted(sizes)
    assert all(sum(sizes[a] for a in anchors[:-1]) < 1_000 for anchors in held)
    assert all(sum(sizes[a] for a in anchors) >= 1_000 for anchors in held[:-1])


def test_induced_sorting_with_queues_on_disk():
    rng = random.Random(3)
    for _ in range(300):
        text = [rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 40))] + [0]
        groups = induced.InducedSorter(np.array(text, np.int16), 1000, memory=40).groups()
        assert np.concatenate(list(groups)[::-1]).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def model_fingerprint(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(documents):
    base = " ".join(f"word{i}" for i in range(400))
    rows = some_texts(4) + ODD[1:-1] + [(900, base), (901, base.replace("word7 ", "other ")), (902, base.upper())]
    marks = {i: model_fingerprint(t) for i, t in rows}
    root = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    got = simhash.near_duplicate_groups(documents(rows)).collect()
    assert by_row(got, "doc_id", "fingerprint", "component_id") == sorted(
        ((i, f"{marks[i]:016x}", root[i]) for i, _ in rows), key=repr)
    kept = simhash.keep_one_per_group(documents(rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values())) and "row" in kept.columns


def test_texts_that_share_an_id_are_judged_apart(documents):
    one, two = (" ".join(f"{w}{i}" for i in range(400)) for w in ("word", "other"))
    rows = [(1, one), (2, one.upper()), (2, two), (None, two), (None, "no id"), (None, "No id")]
    kept = [(r.doc_id, r.text.lower()) for r in simhash.keep_one_per_group(documents(rows)).collect()]
    assert sorted(kept, key=repr) == sorted([(1, one), (2, two), (None, "no id")], key=repr)


def test_close_fingerprints_are_linked(spark):
    rng = random.Random(5)
    bits = [rng.getrandbits(64) for _ in range(40)]
    bits += [b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in bits for _ in range(4)]
    signed = {b - (b >> 63 << 64) for b in bits}
    root = {b: b for b in signed}
    for _ in range(6):
        for a in signed:
            for b in signed:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    links = simhash.fingerprint_links(spark.createDataFrame([(b,) for b in signed], "bits long"))
    got = {r.node: r.root for r in components.component_roots(links).collect()}
    assert all(got.get(b, b) == root[b] for b in signed)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(500, 400), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components.component_roots(links).collect()}
    assert got == {**{i: 0 for i in range(1, 301)}, 500: 400}


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_the_library(tokenizers, file):
    from tokenizers import Tokenizer

    rng = random.Random(6)
    alphabet = ["a", "b", "é", " ", "  ", "\n", "1", "'", "s", "́", "\x1f", "\x85", "²", "Ω", "Σ", "!", "<", "ab"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) for _ in range(500)]
    texts += ["a" * 3000, "x <|endoftext|>y", "don't I'LL we're", *(t or "" for _, t in ODD)]
    library = Tokenizer.from_file(f"{tokenizers}/{file}")
    for text, ids in zip(texts, bpe.load(f"{tokenizers}/{file}").encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_tokens_stay_right_when_rare_words_are_forgotten(tokenizers, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 40)
    texts = [t for _, t in some_texts(13, 200)]
    path = f"{tokenizers}/word_bpe_49k.json"
    once, again = bpe.ByteBpe(path), bpe.ByteBpe(path)
    assert [again.encode([t])[0] for t in texts] == once.encode(texts)
    assert again.encode([]) == [] and again.encode(["", texts[0]])[0] == b""


def test_counts_and_packing_cover_every_row(documents, tokenizers):
    rows = some_texts(7) + ODD
    counts = token_counts.count_tokens(documents(rows), f"{tokenizers}/byte_bpe_50k.json").collect()
    assert by_row(counts, "doc_id", "n_bytes") == sorted(((i, len((t or "").encode())) for i, t in rows), key=repr)
    path = f"{tokenizers}/word_bpe_49k.json"
    pieces = packing.pack(documents(rows), path, capacity=256, group_pieces=50).collect()
    ids = {i: bpe.load(path).encode([t or ""])[0] + b"\1\0\0\0" for i, t in rows}
    filled, total = collections.defaultdict(list), collections.Counter()
    for p in pieces:
        part = ids[p.doc_id][4 * p.start:4 * (p.start + p.length)]
        assert zlib.crc32(part) == p.ids_crc32 and len(part) == 4 * p.length
        filled[p.sequence_id].append((p.offset, p.length))
        total[p.doc_id] += p.length
    assert total == collections.Counter({i: len(x) // 4 * sum(j == i for j, _ in rows) for i, x in ids.items()})
    for parts in filled.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_quality_measures(documents):
    rows = some_texts(8) + ODD + [(50, "a b c a b c # <x>\nq\n q\nq\n\n")]
    want = []
    for i, text in rows:
        words = WORDS.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                     len(lines) - len(set(lines)), covered([words], 3)[0]))
    ledger = quality.rule_ledger(documents(rows))
    assert by_row(ledger.collect(), "doc_id", *quality.MEASURES[:5]) == sorted(want, key=repr)
    alone = {r.rule: r.n_failed for r in quality.ablation(ledger).collect()}
    assert alone["few_words"] == sum(w[1] < 50 for w in want)


def test_mixing_reaches_the_weights(spark):
    rows = [(i, f"t{i}", None if i % 10 == 0 else "big" if i % 10 < 9 else "small") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = collections.Counter(r.source for r in mixing.mix_sources(docs, {"big": 1.0, "small": 3.0}).collect())
    assert got["big"] == pytest.approx(5_000, rel=0.05) and got["small"] == pytest.approx(15_000, rel=0.05)
    assert got[None] == 0 and mixing.mix_sources(docs).filter("source is null").count() > 0
    again = mixing.mix_sources(docs)
    assert again.exceptAll(mixing.mix_sources(docs)).count() == 0


def test_fingerprints_of_edited_texts(documents):
    rng = random.Random(9)
    rows = ODD + [(i, " ".join(f"w{rng.randint(0, 9999)}" for _ in range(300))) for i in range(10, 40)]
    got = syncmers.compare_with_edits(documents(rows)).collect()
    assert len(got) == len(rows)
    long = [r for r in got if (r.doc_id or 0) >= 10]
    assert all(r.near_edited > 0.15 and r.near_next < 0.05 for r in long)
    twice = [r.fingerprint for r in got if r.doc_id == 6]
    assert len(twice) == 2 and len(set(twice)) == 1


def test_fingerprints_of_long_texts_see_small_differences(documents):
    rng = random.Random(12)
    words = lambda n: [f"w{rng.randint(0, 99999)}" for _ in range(n)]
    shared, long = words(400), words(20_000)
    edited = long[:9_000] + words(60) + long[9_060:]
    # Each second text is compared with the one before.
    pairs = [(words(10_000) + shared + words(9_600), words(9_980) + shared + words(9_620)), (long, edited)]
    rows = documents([(i, " ".join(t)) for i, t in enumerate(t for pair in pairs for t in pair)])
    near = {r.doc_id: r.near_next for r in syncmers.compare_with_edits(rows).collect()}
    assert 0 < near[0] < 0.05 and 0.95 < near[2] < 1


def test_fingerprints_have_every_anchor(documents):
    """Two phrases in five are anchors, and likeness counts all of them."""
    rng = random.Random(21)
    long = [f"w{rng.randint(0, 10**9)}" for _ in range(5_000)]
    other = long[:2_000] + [f"v{i}" for i in range(40)] + long[2_040:]
    first, second = sorted(syncmers.compare_with_edits(documents([(0, " ".join(long)), (1, " ".join(other))])).collect())
    a, b = ({r.fingerprint[i:i + 8] for i in range(0, len(r.fingerprint), 16)} for r in (first, second))
    assert 0.37 * len(long) < len(a) < 0.43 * len(long)
    assert first.near_next == second.near_next == pytest.approx(len(a & b) / len(a | b), abs=1e-12)


def test_likeness_of_all_anchors_equals_a_count(spark, documents):
    """With every anchor kept, likeness is the share of common phrases that are no more than 50 words off."""
    rng = random.Random(14)
    base = [f"w{rng.randint(0, 500)}" for _ in range(900)]
    rows = [(0, base), (1, base[:500] + base[700:] + base[500:700]), (2, base[::-1]), (3, base[:80])]
    marks = documents([(i, " ".join(w)) for i, w in rows]).select("doc_id", syncmers.anchors(F.col("text"), 1).alias("m"))
    own = {r.doc_id: {v >> 31: v % (1 << 31) for v in r.m} for r in marks.collect()}
    assert len(own[0]) > 64
    pairs = marks.alias("x").crossJoin(marks.alias("y")).select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), syncmers.likeness(F.col("x.m"), F.col("y.m"), 1).alias("n"))
    for r in pairs.collect():
        a, b = own[r.a], own[r.b]
        shifts = sorted(a[h] - b[h] for h in a.keys() & b.keys())
        near = sum(abs(d - shifts[len(shifts) // 2]) <= syncmers.SLACK for d in shifts)
        assert r.n == pytest.approx(near / len(a.keys() | b.keys()))


def test_fuzzy_lookup_equals_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng = random.Random(10)
    terms = ["".join(rng.choice("abc") for _ in range(rng.randint(3, 7))) for _ in range(30)]
    lexicon = fuzzy.FuzzyLexicon(terms)
    for _ in range(1000):
        word = "".join(rng.choice("abcd") for _ in range(rng.randint(1, 8)))
        near = [(d, t) for t in terms if (d := distance(word, t)) == 0 or d == 1 and len(t) >= 5]
        assert lexicon.match(word) == (min(near)[::-1] if near else None)


def test_toxicity_finds_misspellings_and_spares_quotations(spark, documents):
    rng = random.Random(11)
    plain = lambda: " ".join(f"word{rng.randint(0, 400)}" for _ in range(40))
    labelled = [(f"{plain()} blockhead {plain()}", 1) for _ in range(40)] + [(plain(), 0) for _ in range(200)]
    tables = toxicity.fit(spark.createDataFrame(labelled, "text string, toxic int"))
    rows = [(20, f"{plain()} blockhead"), (21, f"{plain()} blokhead now"), (22, plain()),
            (23, f'{plain()} he wrote "blokhead" there {plain()}'), *ODD]
    got = {r.doc_id: r.predicted for r in toxicity.score_texts(documents(rows), tables).collect()}
    assert [got[i] for i in (20, 21, 22, 23)] == [1, 1, 0, 0] and not any(got[i] for i, _ in ODD)


def test_languages_on_held_out_documents(spark, sf001):
    docs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = [r for r in language.document_languages(spark, sf001).collect() if r.held_out]
    assert sum(docs[r.doc_id] == r.lang_pred for r in rows) / len(rows) > 0.97


def test_a_language_of_many_copies_gets_a_profile(spark):
    rows = [(f"text {i % 2}", "copied") for i in range(400)] + [(f"other {i}", "plain") for i in range(400)]
    assert set(language.fit_profiles(spark.createDataFrame(rows, "text string, lang string"), fit_rows=20)) == {
        "copied", "plain"}


def test_languages_of_odd_texts(documents):
    profiles = language.fit_profiles(documents([(i, "the and of " * 9) for i in range(9)]))
    got = {r.doc_id: r.lang_pred for r in language.identify(documents(ODD + [(9, "12 !")]), profiles).collect()}
    assert [got[i] for i in (1, 2, 3, 9)] == ["und"] * 4 and got[4] == "en"


def test_empty_tables(documents, tokenizers):
    none = documents([(1, "x")]).filter("doc_id = 2")
    vocabulary = f"{tokenizers}/word_bpe_49k.json"
    for result in (phrases.remove_repeated_passages(none), substrings.remove_repeated_strings(none),
                   simhash.near_duplicate_groups(none), simhash.keep_one_per_group(none), quality.rule_ledger(none),
                   token_counts.count_tokens(none, vocabulary), packing.pack(none, vocabulary),
                   mixing.mix_sources(none), syncmers.compare_with_edits(none),
                   language.identify(none, language.fit_profiles(none)),
                   toxicity.score_texts(none, toxicity.fit(none.selectExpr("text", "copy as toxic")))):
        assert result.count() == 0
