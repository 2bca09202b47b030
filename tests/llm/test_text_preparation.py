"""Text-preparation operators against plain-Python versions, on small made-up rows."""

from __future__ import annotations

import math
import os
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from platewise.llm import (chat, decontamination, licenses, mixing, quality_model, quality_rules, simhash,
                           token_files, toxicity)
from platewise.llm.components import connected_components
from platewise.llm.queries import tokenizer_file
from platewise.llm.stores import Stores

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, doc string, copies int"
WORDS = "the of river stone walks under bright old trees and sings for nobody while rain falls on quiet roofs".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with NULLs, empty and long texts, repeated rows and clashing column names."""
    long = prose(1, 6000)
    texts = [prose(2, 120), prose(2, 120) + " end", prose(3, 80), prose(3, 80), "", None, " \t\n", "one", long, long,
             "A, B!\nA, B!\n x ### $5 é", "<|end|> " + prose(4, 60),
             "A <|endoftext|> b <|ENDOFTEXT|> c <|StartOfText|>"]
    rows = [(i, t, "en", f"s{i % 3}", 0, "x", 1) for i, t in enumerate(texts)]
    rows += [rows[2], (None, prose(2, 120), None, None, None, None, None), (3, "other text of a repeated id", "xx", "s0", 1, "", 2)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_rule_counts(docs, none):
    got = sorted((r.doc.text or "", *r[1:6], r.base_failed) for r in quality_rules.judge(docs).collect())

    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (text, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(inside), len(words) < 50 or 2 * len(inside) > len(words))

    assert got == sorted(counts(r.text or "") for r in docs.collect())
    assert quality_rules.without_rejected(none).count() == 0
    assert quality_rules.without_rejected(docs).columns == docs.columns


@pytest.fixture(scope="module")
def judged(spark):
    """Verdicts by name on made-up texts beside much ordinary prose."""
    content = [w for w in WORDS if w not in quality_rules.FUNCTION_WORDS]
    cyrillic = {ord("a") + i: ord("а") + i for i in range(26)}
    texts = {"prose": (prose(5, 70), "en"),
             "word list": (" ".join(np.random.default_rng(6).choice(content, 300)), "en"),
             "token": (prose(7, 70) + " token = " + "0123456789abcdef" * 3, "en"),
             "symbols": (prose(8, 300).replace(" ", "### "), "en"),
             "cyrillic": (prose(9, 200).translate(cyrillic), "ru"),
             "own tag": (" ".join(np.random.default_rng(12).choice(content, 300)), "zz"),
             "own tag of symbols": (prose(13, 300).replace(" ", "### "), "yy"),
             "wrong tag": (prose(14, 200), "de"),
             "untagged cyrillic": (prose(10, 200).translate(cyrillic), None),
             "untagged symbols": (prose(11, 300).replace(" ", "### "), None)}
    rows = [(i, prose(100 + i, 200), "en", "ordinary") for i in range(40)]
    rows += [(100 + i, text, lang, name) for i, (name, (text, lang)) in enumerate(texts.items())]
    rows += [(200 + i, " ".join(np.random.default_rng(15).choice(content, 300)), "xx", "copies") for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, name string")
    return {r.doc.name: r for r in quality_rules.judge(table).collect()}


def test_texts_without_function_words_are_rejected(judged):
    assert judged["prose"].kept and judged["ordinary"].kept
    assert not judged["word list"].base_failed and not judged["word list"].kept


def test_junk_cannot_be_its_own_reference(judged):
    for name in ("own tag", "own tag of symbols", "copies"):
        assert not judged[name].base_failed and not judged[name].kept
    assert judged["wrong tag"].kept


def test_trusted_references_replace_those_of_the_table(spark):
    def table(texts):
        return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    content = [w for w in WORDS if w not in quality_rules.FUNCTION_WORDS]
    junk = table([" ".join(np.random.default_rng(i).choice(content, 300)) for i in range(30)])
    trusted = quality_rules.language_references(quality_rules.text_counts(table([prose(i, 200) for i in range(30)])))
    assert quality_rules.judge(junk).where("kept").count() == 30
    assert quality_rules.judge(junk, references=trusted).where("kept").count() == 0


def test_one_long_token_does_not_reject_prose(judged):
    assert judged["token"].class_distance > 0.17 and judged["token"].kept
    assert not judged["symbols"].base_failed and not judged["symbols"].kept


def test_other_scripts_are_kept(judged):
    assert judged["cyrillic"].kept and judged["untagged cyrillic"].kept
    assert not judged["untagged symbols"].base_failed and not judged["untagged symbols"].kept


def _fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, none):
    rows = simhash.near_duplicates(docs).collect()
    wanted = Counter((r.doc_id, f"{_fingerprint(r.text):016x}") for r in docs.collect())
    assert Counter((r.doc_id, r.fingerprint) for r in rows) == wanted
    group = {int(r.fingerprint, 16): r.component_id for r in rows}
    assert group[0] == 4 and len({r.component_id for r in rows if r.doc_id in (2, 8, 9)}) == 2
    assert simhash.near_duplicates(none).count() == 0
    left = simhash.without_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(set(group.values()))


@pytest.mark.parametrize("most", [4096, 6])
def test_links_connect_all_close_fingerprints(spark, most):
    draw = np.random.default_rng(3)
    bits = {int(x) for x in draw.integers(0, 2**63, 60)}
    for centre in list(bits)[:4]:  # crowds around a few centres
        for _ in range(40):
            bits.add(centre ^ sum(1 << int(b) for b in draw.choice(63, draw.integers(1, 6), replace=False)))
    bits = sorted(bits)
    parent = {b: b for b in bits}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(bits):
        for b in bits[i + 1:]:
            if (a ^ b).bit_count() <= 4:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    stores = Stores(spark, "test")
    links = stores.keep(simhash.near_links(spark.createDataFrame([(b,) for b in bits], "bits bigint"), 4, stores, most))
    found = {r.node: r.component for r in connected_components(links, stores).collect()}
    assert {b: found.get(b, b) for b in bits} == {b: root(b) for b in bits}


def test_benchmark_passages(spark, docs, none):
    items = spark.createDataFrame([(7, prose(2, 120)[50:200]), (8, "One"), (8, "x é"), (9, None), (None, prose(3, 80)), (10, "--")],
                                  "item_id bigint, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    wanted = []
    for doc in docs.collect():
        own, hit, found = words(doc.text), set(), set()
        for item in items.collect():
            theirs = words(item.text)
            size = min(10, len(theirs))
            for i in range(len(theirs) - size + 1 if theirs else 0):
                for j in range(len(own) - size + 1):
                    if own[j: j + size] == theirs[i: i + size]:
                        hit |= set(range(j, j + size))
                        found |= {item.item_id} - {None}
        wanted.append((doc.doc_id, len(own), len(hit), len(found)))
    got = decontamination.contamination(docs, items)
    assert Counter(tuple(r[:4]) for r in got.collect()) == Counter(wanted)
    for most in (10**6, 100):  # one automaton, then several
        for r in decontamination.find_passages(docs, items, most_chars=most).where("doc.doc_id = 7").collect():
            assert [r.doc.text[p.start: p.end] for p in r.passages] == ["one"] and r["items"] == ["8"]
    assert decontamination.without_contaminated(none, items).count() == 0
    assert decontamination.without_contaminated(docs, items.limit(0)).count() == docs.count()


def test_source_mix(spark, none):
    sizes = {"a": 3000, "b": 60_000, None: 20_000, "c": 40_000}
    rows = [(i, prose(i, 40), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n // 40))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.mix_report(docs).collect()
    assert all(r.taken <= 3 * r["size"] for r in got) and len(got) == len(rows)
    assert sorted(got) == sorted(mixing.mix_report(docs.repartition(5)).collect())
    # By hand: a stops at 9,000; the other 114,000 are shared 2 : 1 : 5, where NULL stops at 60,000.
    wanted = {3000: 9000, 60_000: 36_000, 40_000: 18_000, 20_000: 60_000}
    for size, target in wanted.items():
        own = [r for r in got if r.source_size == size]
        assert own[0].target == pytest.approx(target) and abs(sum(r.taken for r in own) - target) <= 40
    assert mixing.mixed(none).count() == 0


def test_inclusion_adds_up_to_what_is_wanted(spark):
    words = {0: 1000, 4: 500, 12: 800, 20: 0, -8: 3000}
    levels = spark.createDataFrame([(s, w, k, n) for s, w in (("a", 2000.0), (None, 4800.0), ("b", 0.0)) for k, n in words.items()],
                                   "source string, wanted double, step int, words bigint")
    for source, wanted in (("a", 2000), (None, 4800), ("b", 0)):
        share = {r.step: r.share for r in mixing.inclusion(levels).collect() if r.source == source}
        assert sum(share[k] * n for k, n in words.items()) == pytest.approx(wanted)
        free = [k for k in words if share[k] < 1]
        assert all(share[k] == pytest.approx(share[-8] * 2 ** ((k + 8) / 4)) for k in free)


def test_draws_match_their_probabilities(spark):
    rows = [(s * 100 + i, "w " * (10 * 4 ** (i % 4)), f"{s:02}") for s in range(90) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    groups = {}
    for r in mixing.with_copies(docs).collect():
        extra = r.copies - int(r.target / r.source_size + 1e-9)
        groups.setdefault((round(r.target), r.size), []).append((extra, r.share))
    assert len(groups) == 12 and len({round(share[0][1], 3) for share in groups.values()}) > 6
    for drawn in groups.values():
        extra, share = np.mean(drawn, axis=0)
        assert abs(extra - share) < 0.08 and {e for e, _ in drawn} <= {0, 1}


def test_repeated_rows_are_drawn_one_by_one(spark):
    rows = [(1, "w " * 10, "a", 0)] * 1000 + [(2, "v " * 10, "b", 0)] * 1000
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int").repartition(7)
    got = mixing.mix_report(docs).groupBy("doc_id", "target").agg({"taken": "sum"}).collect()
    assert len(got) == 2 and all(abs(r["sum(taken)"] - r.target) <= 10 for r in got)
    assert mixing.mixed(docs).columns == docs.columns


def test_token_files_round_trip(spark, docs, none, scratch):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_file())
    for name, table in (("some", docs), ("none", none)):
        token_files.write_token_files(table, f"{scratch}/{name}", tokenizer_file(), 2)
        got = token_files.read_token_files(spark, f"{scratch}/{name}", with_ids=True).orderBy("start").collect()
        ids = [[*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in table.collect()]
        assert Counter((r.doc_id, *r.ids) for r in got) == Counter((r.doc_id, *i) for r, i in zip(table.collect(), ids))
        assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: (i is not None, i))
        assert [r.start for r in got] == [sum(x.n_tokens for x in got[:i]) for i in range(len(got))]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got)


@pytest.mark.parametrize("n", [0, 1, 257, 700_000])
def test_block_decodes_from_every_checkpoint(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 40_000)
    coder = token_files.Coder(token_files.scaled(dict(Counter(ids.tolist()))))
    data = coder.encode(ids)
    _, _, _, lanes, marks, _ = token_files.HEADER.unpack_from(data)
    assert (coder.decode(data) == ids).all()
    for mark in range(marks):
        first = mark * token_files.CHECKPOINT * lanes
        assert (coder.decode(data, mark, 3) == ids[first: first + 3 * lanes]).all()
    if n:
        with pytest.raises(ValueError):
            coder.decode(data[:-1] + bytes([data[-1] ^ 1]))


@pytest.mark.parametrize("score,label,least", [(quality_model.quality_scores, "quality", 0.97), (toxicity.toxicity_scores, "toxic", 0.9)])
def test_classifiers_on_held_out_documents(spark, docs, none, score, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = score(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    held = got.where("held_out").join(labels, "doc_id").where(f"{label} is not null").toPandas()
    assert (held.predicted == held[label]).mean() >= least
    assert held.predicted[held[label] == 1].mean() >= 0.85 and held.predicted[held[label] == 0].mean() <= 0.02
    assert score(docs, labels.limit(0)).count() == docs.count() and score(none, labels).count() == 0


def test_chat_from_each_side(spark):
    # Invented turns.
    turns = spark.createDataFrame(
        [(1, 1, "ann", "Hi <|end|>"), (1, 0, "system", "Be kind."), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (2, None, None, "x"),
         (2, None, None, "x"), (3, 0, "system", "alone")] + [(4, t, "ann", "a") for t in range(130)],
        "conv_id bigint, turn bigint, role string, text string")
    got = {(r.conv_id, r.part, r.speaker): r for r in chat.rotated(turns).collect()}
    assert set(got) == {(1, 0, "ann"), (1, 0, "bob"), (2, -1, "unnamed"), (4, 0, "ann")}
    ann = got[1, 0, "ann"]
    assert ann.text == ("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi < |end|><|end|>\n<|user bob|>\n<|end|>\n"
                        "<|assistant|>\nBye<|end|>\n")
    assert [ann.text[s.start: s.end] for s in ann.targets] == ["Hi < |end|><|end|>\n", "Bye<|end|>\n"]
    assert "<|user ann|>\nBye" in got[1, 0, "bob"].text and got[2, -1, "unnamed"].n_turns == 2
    assert got[4, 0, "ann"].n_turns == 130
    assert chat.rotated(turns.limit(0)).count() == 0


def test_huge_chat_in_consecutive_runs(spark):
    # Invented turns; many share a number and are equal.
    rows = [(1, 0, "system", "Be kind.")] + [(1, 1 + t // 2, "ann", f"a{t // 2:03}") for t in range(299)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = sorted(chat.rotated(turns, run_turns=50, context_turns=10).collect(), key=lambda r: r.part)
    assert [r.n_turns for r in got] == [50] + [61] * 5
    assert all(r.text.startswith("<|system|>\nBe kind.") for r in got)
    assert [r.text[s.start: s.end][:4] for r in got for s in r.targets] == [r[3] for r in rows[1:]]


def test_later_turns_leave_earlier_parts_alone(spark):
    # Invented turns: the second dialogue goes on where the first one ends.
    rows = [(c, t, ("ann", "bob")[t % 2], f"a{t}") for c, n in ((1, 512), (2, 513), (3, 700)) for t in range(n)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {(r.conv_id, r.part, r.speaker): (r.text, r.targets, r.n_turns) for r in chat.rotated(turns).collect()}
    assert got[1, 0, "ann"][2] == 512
    for who in ("ann", "bob"):
        assert got[1, 0, who] == got[2, 0, who] == got[3, 0, who]
    assert sum(len(targets) for _, targets, _ in got.values()) == len(rows)


def test_later_parts_repeat_all_instructions(spark):
    # Invented turns, with a new instruction in the middle and an old one told again.
    told = {0: "Be kind.", 300: "Be brief.", 301: "Be kind."}
    rows = [(c, t, "system" if t in told else "ann", told.get(t, f"a{t}")) for c in (1, None) for t in range(600)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    parts = chat.rotated(turns, run_turns=64).collect()
    assert len(parts) == 20
    for r in parts:
        assert r.text.count("Be brief.") == (r.part >= 300 // 64)
        assert r.text.count("Be kind.") == 1 + (r.part == 300 // 64)
    assert sum(len(r.targets) for r in parts) == 2 * 597


def test_licenses(spark, none):
    mit = dict(licenses.KNOWN[:1])["MIT"]
    docs = spark.createDataFrame([(1, "Copyright (c) 2020 Someone\n\n" + mit.upper().replace(",", "")), (2, "Text.\nreleased under the MIT licence\nmore"),
                                  (3, mit + " and more"), (4, None), (5, "")], "doc_id bigint, text string")
    got = sorted((r.doc_id, r.license, r.whole_text, r.n_lines) for r in licenses.find_licenses(docs).collect())
    assert got == [(1, "MIT", True, 0), (2, "MIT", False, 1)]
    assert licenses.find_licenses(none).count() == 0


def test_licence_files_in_any_wrapping(spark):
    whole = [(name, text) for name, text in licenses.KNOWN if len(text) > 300]
    assert len(whole) == 6
    rows = []
    for name, text in whole:
        for title in ("", f"{name.split('-')[0]} License\n\n", f"The {name.split('-')[0]} License ({name})\n"):
            if title and name == "Unlicense":
                continue
            for width in (50, 72, 79, 10_000):  # made-up holder
                body = "\n\n".join(textwrap.fill(p, width) for p in re.split(r"\n\s*\n", text))
                rows += [(name, f"{title}Copyright (c) 2019-2021 Jane Roe\n\n{body}\n"), (name, f"{title}{body}")]
            if name not in ("Unlicense",):
                rows.append((name, " ".join(f"{title} Copyright 2020 Jane Roe. {text}".split())))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, (_, t) in enumerate(rows)], "doc_id int, text string, form string, n int")
    got = {r.doc_id: r.license for r in licenses.find_licenses(docs).where("whole_text").collect()}
    assert [i for i, (name, _) in enumerate(rows) if got.get(i) != name] == []
    long = spark.createDataFrame([(1, whole[0][1] * 3000), (2, "copyright " * 100_000)], "doc_id int, text string")
    assert licenses.find_licenses(long).where("whole_text").count() == 0
