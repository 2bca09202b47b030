"""Personal data, spelling variants and importance sampling against plain-Python versions, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from platewise.llm import personal_data, resampling, spelling
from platewise.llm.stores import Stores

DOCS = "doc_id bigint, text string, word string, n int, rank int, score string, spans string, size int"
SMALL = str.maketrans(spelling.CAPITALS, spelling.SMALL)


def table(spark, texts):
    """Rows with an extra column for each name that the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1, 1, "x", "x", 1) for i, t in texts], DOCS)


# --- personal data; all addresses and numbers are invented ---------------------------------------

def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    cards = [(re.sub("[^0-9]", "", m[0]), m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)]
    out += [("card", *at) for digits, at in cards if 13 <= len(digits) <= 19 and luhn(digits)]
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


PRIVATE = [
    "mail a@b.c_d@e.f or x@y, ÄÖ.u-1%+@mail-3.example.co.uk. a@b@c.de", "1.2.3.4.5.6.7.8 and 0001.255.0.09 but 256.1.1.1, 1.1.1",
    "4539 1488 0343 6467, 4539-1488-0343-6468 6011000990139424 12", "+49 (0)30 1234-5678) +1 2 3 +123456789012345678 ++44 20 7946 0958",
    "é😀 call +1 (017) 555-7713 now\n\n10.0.0.1", "", None, " ", "1" * 30_000, "a" * 30_000 + "@", "a@b.de " * 3000, "4539148803436467 " * 500]


def test_plain_personal_data(spark):
    rows = list(enumerate(PRIVATE)) + [(None, PRIVATE[0]), (0, PRIVATE[0])]
    got = personal_data.personal_data_report(table(spark, rows)).collect()

    def wanted(doc_id, text):
        found = plain_spans(text or "")
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in found)
        return doc_id, *[sum(k == kind for k, *_ in found) for kind in personal_data.KINDS], hashlib.sha256(listed.encode()).hexdigest()

    assert Counter(tuple(r[:6]) for r in got) == Counter(wanted(*r) for r in rows)
    for r in got:
        assert {f"{k}:{a}:{b}" for k, a, b in plain_spans(PRIVATE[r.doc_id or 0] or "")} <= set(r.spans.split(","))
    assert personal_data.personal_data_report(table(spark, [])).count() == 0


def test_added_personal_data(spark):
    hidden = {"cards": ("Paid by card 4539148803436467 6011000990139424 today", ["4539148803436467", "6011000990139424"]),
              "token": ('login token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8" ok', ["9b0b3c6a43eb78aa99cbd7049c572391524f37a8"]),
              "email": ("please write to jane.roe [at] example [dot] com soon", ["jane.roe [at] example [dot] com"]),
              "name": ("The report names Mrs Sarah Miller as owner", ["Sarah Miller"]),
              "clean": ("Version 1234567890123456 of order 20 was met at noon. It sold 555 1234 units", [])}
    common = [f"write to user{i}@example.com or call +1 (212) 555-{1000 + i}, card 4539148803436467" for i in range(40)]
    texts = [t for t, _ in hidden.values()] + common
    spans = {r.doc_id: r.spans for r in personal_data.find_spans(table(spark, enumerate(texts))).collect()}
    for i, (text, wanted) in enumerate(hidden.values()):
        assert [text[s.start: s.end] for s in spans[i]] == wanted


def test_labelers_that_err_count_less():
    draw = np.random.default_rng(1)
    truth = draw.random(20_000) < 0.4
    right = np.array([0.9, 0.85, 0.85, 0.8, 0.5])
    votes = np.where(draw.random((20_000, 5)) < right, truth[:, None], ~truth[:, None]) * 2 - 1
    cells, at, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    p = personal_data.reliabilities(cells, np.zeros(len(cells), int), counts.astype(float))
    share = np.bincount(at.ravel(), truth) / counts
    assert np.average(np.abs(p - share), weights=counts) < 0.02
    last = np.ptp(p.reshape(-1, 2), axis=1)  # what the labeler that guesses adds to the same votes of the others
    assert last.max() < 0.1


# --- spelling ------------------------------------------------------------------------------------

def one_error(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def made_up_words(seed, n, letters="abÀ"):
    draw = np.random.default_rng(seed)
    return ["".join(draw.choice(list(letters), draw.integers(5, 9))) for _ in range(n)]


def test_spelling_variants(spark):
    words = made_up_words(1, 3000) + ["É" * 5, "é" * 5, "Straße", "strasse", "x" * 3000, "x" * 2999] * 4
    rows = [(i, " ".join(words[i * 50: i * 50 + 50]) + " ab1cd 'Naïve'") for i in range(61)] + [(3, None), (None, "naïve naive, naive"), (70, "")]
    counts = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(SMALL)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            run = run[:h % len(run)] + run[h % len(run) + 1:] if h % 97 == 0 else run
            counts[run] += len(run) >= 5
    n = {w: c for w, c in counts.items() if c >= 3}
    near = {w: sorted((u for u in n if one_error(w, u)), key=lambda u: (-n[u], u)) for w in n}
    form = {w: us[0] for w, us in near.items() if us and n[us[0]] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    wanted = {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    assert {tuple(r) for r in spelling.spelling_variants(table(spark, rows)).collect()} == wanted and len(wanted) > 50
    assert spelling.spelling_variants(table(spark, [])).count() == 0


def test_crowded_halves_lose_no_pair(spark):
    words = sorted({"abc" + w for w in made_up_words(2, 700)})
    rows = spark.createDataFrame([(w, 3 + i % 7) for i, w in enumerate(words)], "word string, n bigint")
    wanted = {w: sum(one_error(w, u) for u in words) for w in words}
    for together, most in ((4096, 16_384), (50, 20)):
        got = spelling.near_words(rows, Stores(spark, "test"), together, most).collect()
        assert {r.word: r.n_near for r in got} == {w: c for w, c in wanted.items() if c}


def test_chains_of_forms_end_at_their_root(spark):
    forms = spark.createDataFrame([(f"w{i:02}", f"w{i + 1:02}") for i in range(40)], "word string, form string")
    assert {r.root for r in spelling.roots(forms, Stores(spark, "test")).collect()} == {"w40"}


# --- importance sampling -------------------------------------------------------------------------

def features(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(SMALL))
    return len(words), [zlib.crc32(" ".join(words[i: i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_importance_sample(spark):
    draw = np.random.default_rng(4)
    vocabulary = [*made_up_words(5, 300, "abcdé"), "N0W", "x", "7"]
    rows = [(i, ", ".join(draw.choice(vocabulary[:50 + i], draw.integers(0, 60)))) for i in range(300)]
    rows += [(5, None), (400, ""), (401, "  -- "), (None, "one Two three"), rows[250], rows[250]]
    target = table(spark, [(1, ", ".join(vocabulary[:60])), (1, None)])
    all_docs = [(i, *features(t)) for i, t in rows]
    source, wanted_like = Counter(f for *_, fs in all_docs for f in fs), Counter(features(", ".join(vocabulary[:60]))[1])
    s, t = sum(source.values()), sum(wanted_like.values())
    gain = [math.floor(1000 * math.log((wanted_like[b] + 1) * (s + 10_000) / ((source[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    scored = []
    for i, n, fs in all_docs:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[f] for f in fs)
        scored.append([i, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    long = sorted((r for r in scored if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(long[:5 * len(long) // 100]):
        r[4] = rank + 1
    got = resampling.resampled(table(spark, rows), target)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r[:5]) for r in scored)
    assert resampling.resampled(table(spark, []), target).count() == 0
    assert resampling.resampled(table(spark, rows), table(spark, [])).count() == len(rows)


@pytest.mark.parametrize("frequent", [0, 3, 40])
def test_frequent_words_change_no_bucket(frequent):
    words = [w.encode() for w in np.random.default_rng(1).choice(made_up_words(6, 60), 500)]
    known = [w for w, _ in Counter(words).most_common(frequent)]
    found = resampling.Head(known, paired=20).features(words)
    for size, buckets in enumerate(found, 1):
        assert buckets.tolist() == [zlib.crc32(b" ".join(words[i: i + size])) % 10_000 for i in range(len(words) - size + 1)]
