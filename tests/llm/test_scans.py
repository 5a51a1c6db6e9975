"""Secrets, periodic passages and hard negatives against plain models, on rows made up for the test."""

import math
import random
import re

import numpy as np
import pytest

from tickwatch.llm import negatives, periodic, secrets

ODD = [(None, "a row without an id"), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "é 日本 " * 40),
       (6, "same line\n" * 30), (6, "same line\n" * 30), (7, "long " * 30_000)]


def model_runs(words, min_words, min_periods):
    """Every stretch with a period that is as long as can be and has no smaller period."""
    found = set()
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            size = i + q - start
            if i > start and size >= max(min_words, min_periods * q) and not any(
                    all(words[k] == words[k + d] for k in range(start, start + size - d)) for d in range(1, q)):
                found.add((start, size, q))
            i = max(i, start + 1)
    return sorted(found)


def repetitive_words(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        block = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(1, 7))]
        words += (block * 12)[:rng.randint(1, 60)]
    return words


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(1)
    for _ in range(600):
        words = repetitive_words(rng)
        for least, periods in ((24, 3), (6, 2), (9, 3)):
            assert periodic.find_runs(words, least, periods) == model_runs(words, least, periods)


def test_runs_and_collapsed_texts_of_documents(documents):
    rng = random.Random(2)
    rows = [(100 + i, " ".join(repetitive_words(rng))) for i in range(80)] + ODD[:-1]
    got = periodic.periodic_runs(documents(rows)).collect()
    want = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = model_runs(words, 24, 3)
        gone = {j for s, n, q in runs for j in range(s + q, s + n)}
        want.append((i, runs, " ".join(w for j, w in enumerate(words) if j not in gone)))
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=repr) == sorted(want, key=repr)


def test_summary_of_runs(documents):
    rows = [(1, " ".join(["a b"] * 20 + ["x"] + ["c"] * 30)), (2, "no run"), (3, "long " * 30_000)]
    got = {r.doc_id: r for r in periodic.run_summary(documents(rows)).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (2, 41, 30, 1, 30_000)
    assert (got[2].n_runs, got[2].start, got[2].exponent_milli) == (0, None, None)
    assert got[3].length == 30_000


def model_negatives(rows, low=80, high=100, size=5):
    """(anchor, positive, rank, negative, scores), scoring every anchor with every row."""
    rows = sorted((i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if None not in (i, v, label)
                  and all(x is not None and math.isfinite(x) for x in v))
    width = max((len(v) for _, _, v in rows), default=0)
    rows = [(i, label, v + [0] * (width - len(v))) for i, label, v in rows]
    out = []
    for anchor, own, v in rows:
        if anchor % 10:
            continue
        near = sorted((-sum(a * b for a, b in zip(v, w)), i, label) for i, label, w in rows if i != anchor)
        for p, positive, _ in [x for x in near if x[2] == own][:size]:
            fit = [x for x in near if x[2] != own and low * -p <= 100 * -x[0] <= high * -p][:size]
            out += [(anchor, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(8192, 1024), (50, 7)])
def test_hard_negatives_equal_a_full_comparison(spark, blocks):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 12))
    rows = [(i, [float(np.float32(x)) for x in centres[rng.integers(4)] * 0.2 + rng.normal(size=12) * 0.1],
             int(rng.integers(3))) for i in range(400)]
    # Copies, opposites, an only member of its label, and rows that take no part.
    rows += [(1000 + i, rows[i][1], rows[i][2]) for i in range(0, 60, 5)]
    rows += [(1100, [-x for x in rows[0][1]], 7), (1110, [0.0] * 12, 1), (1120, [0.5, 0.5], 2), (1130, None, 1),
             (1140, [math.nan] * 12, 1), (1150, [1.0, None], 1), (1160, [1.0], None), (None, [1.0], 1),
             (1170, [math.inf], 1), (1180, [], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, score string")
    got = negatives.mine_hard_negatives(table, "vec_id % 10 = 0", block_rows=blocks[0], block_anchors=blocks[1])
    assert sorted(map(tuple, got.collect())) == model_negatives(rows)
    assert negatives.mine_hard_negatives(table.limit(0), "vec_id % 10 = 0").count() == 0
    assert negatives.mine_hard_negatives(table, "vec_id < 0").count() == 0


def test_index_finds_every_pair_above_a_threshold():
    rng = np.random.default_rng(4)
    rows = np.floor(rng.normal(size=(300, 20)) * np.linspace(90, 1, 20))
    anchors = np.floor(rng.normal(size=(9, 20)) * np.linspace(90, 1, 20))
    search = negatives.WindowSearch(rows, np.arange(300), np.zeros(300))
    for least in (-1e9, 0, 3e3, 2e4, 1e6):
        anchor, row, score = search.above(anchors, np.full(9, float(least)))
        full = anchors @ rows.T
        assert set(zip(anchor.tolist(), row.tolist(), score.tolist())) == {
            (a, r, full[a, r]) for a, r in zip(*np.nonzero(full >= least))}


# Invented credentials: random digits in the forms that real ones have.
def invented(rng, n=40, digits="0123456789abcdef"):
    return "".join(rng.choice(digits) for _ in range(n))


def invented_texts(rng, n):
    words = lambda: " ".join(f"w{rng.choice('abcdefgh')}{rng.choice(['ing', 'er', 'ed'])}" for _ in range(30))
    forms = ('token = "{}"', "password: {}", "{}", "api_key={}", "mail {} at noon")
    return [(i, f"{words()} {forms[i % 5].format(invented(rng) if i % 5 < 4 else 'joe.x@example.com')} {words()}")
            for i in range(n)]


def test_patterns():
    rng = random.Random(5)
    key, text = "AKIA" + invented(rng, 16, "ABC123"), invented(rng)
    found = lambda t: [(k, t[a:b]) for a, b, k in secrets.pattern_spans(t)]
    assert found(f"é PASSWORD : '{key}' {text}") == [
        ("assign", f"PASSWORD : '{key}"), ("access", key), ("hex", text)]
    assert found("token=abc12 secret: token:abcdef") == []
    assert found("token=token:abcdef AKIA123 deadbeef") == []
    assert found("toKen=abcdef12") == []


def test_field_finds_secrets_in_unseen_texts_and_forms(spark, documents):
    rng = random.Random(6)
    field = secrets.fit_field(documents(invented_texts(rng, 600)))
    unseen = invented_texts(rng, 100)
    hits = field.secrets([t for _, t in unseen])
    assert all(bool(h) == (i % 5 < 4) for (i, _), h in zip(unseen, hits))
    odd = f'weding bearer = "{invented(rng, 20)}" wbing'
    got = {r.doc_id: r.spans for r in secrets.find_secrets(documents(ODD + [(9, odd)]), field).collect()}
    assert [s.kind for s in got[9]] == ["tagged"] and not any(got[i] for i, _ in ODD)


def test_certain_tokens_do_not_change_the_tagging():
    rng = random.Random(7)
    windows = [w[1:] for _, t in invented_texts(rng, 300) if (w := secrets.tagged_window(t))]
    field = secrets.SecretField.fit(windows)
    for _ in range(300):
        scores = np.array([[rng.gauss(-1, 2), rng.gauss(-1, 2)] for _ in range(rng.randint(1, 30))])
        tags = [0] * len(scores)
        for a, b in field._open_stretches(scores):
            tags[a:b] = field._decode(scores[a:b].tolist())
        assert tags == field._decode(scores.tolist())


def test_nothing_to_learn_and_empty_tables(documents):
    none = documents([(1, "x")]).filter("doc_id = 2")
    assert secrets.fit_field(none) is None and secrets.fit_field(documents([(1, "plain words")])) is None
    assert secrets.find_secrets(none).count() == 0 and periodic.periodic_runs(none).count() == 0
    assert periodic.run_summary(none).count() == 0
