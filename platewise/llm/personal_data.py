r"""Personal data in texts, by weak supervision instead of hand-labelled examples.

Four kinds have a plain definition (e-mail and IP addresses, card and phone
numbers); what it matches always counts. Further candidates come from wider
patterns: cards and phones that run into other digits, addresses written with
"at" and "dot", IPv6 addresses, access tokens, people's names.

Three labelers vote on every candidate (yes, no, no opinion): a strict format, a
gazetteer of known values, and the words before it. Expectation-maximisation
(Dawid and Skene's model) estimates from the votes alone how reliable each
labeler is for each kind and how likely each combination of votes is right.
These probabilities train a logistic regression over votes and shape, which
decides. Candidates are few and their features are small whole numbers, so
the driver sees only counts per combination, at most some thousands of rows.

NULL texts count as empty and have no spans. Every row gives one row, repeated
rows and NULL ids included. Positions are code points, ends exclusive. A text is
searched as a whole: it must fit a task's memory twice, and the time for a text
with n spans grows with n * n (seconds at 50,000).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.stores import Stores

# Possessive quantifiers and the start conditions change no match: they keep long runs of
# letters or digits from being tried again at every character.
KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MORE = ["token", "person"]

GIVEN_NAMES = ("James John Robert Michael William David Richard Joseph Thomas Charles Mary Patricia Jennifer Linda Elizabeth "
               "Barbara Susan Jessica Sarah Karen Hans Peter Klaus Jürgen Wolfgang Monika Ursula Sabine Juan José Carlos Antonio "
               "Manuel María Carmen Isabel Pierre Michel Philippe Jean Marie Nathalie Sophie Camille").split()
CANDIDATES = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]++(?: ?[\[(]at[\])] ?| at )[A-Za-z0-9-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[A-Za-z0-9-]++)+",
    "ip": r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])",
    "card": r"(?<![0-9])[0-9]{4}(?:[0-9]{9,15}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|([ -])[0-9]{6}\2[0-9]{5})(?![0-9])",
    "phone": r"(?<![\w+.])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "token": r"(?<![\w-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{20,}+(?!\w)",
    "person": rf"(?<!\w)(?:{'|'.join(GIVEN_NAMES)})(?: \p{{Lu}}\p{{Ll}}+){{1,2}}(?!\w)",
}
# What a strict reader of the kind accepts. Cards need a valid check digit besides.
FORMATS = {
    "email": r"^[A-Za-z0-9][^@ ]*+(?:@| ?[\[(]at[\])] ?| at )[A-Za-z0-9-]+.*[A-Za-z]{2}$",
    "ip": r"^(?!0|127\.|255\.).*$",
    "card": r"^[0-9]{4}(?:[0-9]+|[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4}|[ -][0-9]{6}[ -][0-9]{5})$",
    "phone": r"^(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{2,4}(?:[ .-]?[0-9]{2,4})?$",
    "token": r"^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_-]+)$",
    "person": r"^\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}+$",
}
# Known values: top-level domains, prefixes of card issuers, usual country codes, token prefixes.
KNOWN = {
    "email": r"(?:\.| dot |[\])] ?)(?:com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|us|ch|at|eu)$",
    "ip": r"^(?:10\.|192\.168\.|[1-9][0-9]?\.|1[0-9]{2}\.|2[01][0-9]\.|22[0-3]\.|2001:|fe80:)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|35|36|6011|65)",
    "phone": r"^(?:\+(?:1|7|20|27|3[0-69]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])(?:[^0-9]|[0-9]{6})|\([0-9]{3}\))",
    "token": r"^(?:sk|pk|gh[pousr]|xox[abprs]|AKIA|eyJ)[A-Za-z0-9_-]",
    "person": rf"^(?:{'|'.join(GIVEN_NAMES)}) ",
}
# Words shortly before a value that speak for its kind.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mailto|write|contact|reach|correo|courriel)\b",
    "ip": r"(?i)\b(?:ip|host|server|login|client|address|from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|karte|tarjeta|carte)\b",
    "phone": r"(?i)\b(?:phone|tel|call|fax|mobile|cell|whatsapp|telefon|teléfono)\b",
    "token": r"(?i)(?:token|secret|password|passwd|key)[\"' ]{0,2}[=:][\"' ]{0,2}$",
    "person": r"(?i)\b(?:mr|mrs|ms|dr|name|named|signed|regards|contact|señor|herr|frau|madame|monsieur)\b",
}
AGAINST = r"(?i)\b(?:version|isbn|order|invoice|section|chapter|page|total|no|number|id|doi)\b\W{0,3}$"
LABELERS = ["format", "known", "cue"]
SHAPE = ["free", "separated", "long"]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(text: Column) -> Column:
    return _digits(text).rlike("^[0-9]{13,19}$") & F.call_function("luhn_check", _digits(text))


def _accepted(kind: str, text: Column) -> Column:
    """Whether a match of the kind's plain pattern counts."""
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return text.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return _passes_luhn(text)
    if kind == "phone":
        return F.length(_digits(text)).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str, gate: Column) -> Column:
    """Matches of ``pattern`` and the stretches around them, where ``gate`` lets a text through.

    A stretch keeps its length and what stands next to the matches.
    """
    around = F.transform(F.split(text, pattern, -1), lambda g: F.struct(
        F.char_length(g).alias("size"), F.right(g, F.lit(28)).alias("end"), F.left(g, F.lit(2)).alias("start")))
    return F.when(gate, F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("texts"), around.alias("around")))


def _placed(found: Column) -> Column:
    """Matches with their positions, from the sum of all lengths before each."""
    empty = F.array().cast("array<bigint>")
    steps = F.transform(found["texts"], lambda t, i: (F.get(found["around"], i)["size"] + F.char_length(t)).cast("bigint"))
    ends = F.aggregate(steps, F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("all")), lambda done, step: F.struct(
        (done["at"] + step).alias("at"), F.array_append(done["all"], done["at"] + step).alias("all")), lambda done: done["all"])
    return F.transform(F.arrays_zip(found["texts"].alias("text"), ends.alias("end"),
                                    F.slice(found["around"], 1, F.size(found["texts"])).alias("before")), lambda m, i: F.struct(
        (m["end"] - F.char_length(m["text"])).alias("start"), m["end"].alias("end"), m["text"].alias("text"),
        m["before"]["end"].alias("before"), F.get(found["around"], i + 1)["start"].alias("after")))


def _by_kind(kind: Column, patterns: dict[str, str], text: Column) -> Column:
    out = F.lit(False)
    for name, pattern in patterns.items():
        out = F.when(kind == name, text.rlike(pattern)).otherwise(out)
    return out


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _judged(span: Column) -> Column:
    """A span's position with the labelers' votes and its shape."""
    kind, text, before, after = (span[c] for c in ("kind", "text", "before", "after"))
    strict = _by_kind(kind, FORMATS, text) & ((kind != "card") | _passes_luhn(text))
    return F.struct(
        kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end"), span["plain"].alias("plain"),
        _vote(strict, ~strict).alias("format"),
        _vote(_by_kind(kind, KNOWN, text), kind.isin("card", "email")).alias("known"),
        _vote(_by_kind(kind, CUES, before), before.rlike(AGAINST)).alias("cue"),
        (~before.rlike(r"[\w-]$") & ~F.coalesce(after, F.lit("")).rlike(r"^[\w-]")).cast("int").alias("free"),
        text.rlike(r"[ ().-]").cast("int").alias("separated"), (F.char_length(text) >= 16).cast("int").alias("long"))


def reliabilities(votes: np.ndarray, kinds: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each combination of votes is right, by expectation-maximisation.

    ``votes`` (combinations x labelers) holds -1, 0 and 1. Labelers are taken to err
    independently, each with its own rates for each kind. A few imagined
    votes, mostly right, hold the rates of rare kinds in place.
    """
    right = 1 / (1 + np.exp(-1.5 * votes.sum(1)))
    imagined = np.array([[6.0, 3.0, 1.0], [1.0, 3.0, 6.0]])  # votes -1, 0, 1 on wrong and on right candidates
    for _ in range(rounds):
        log = np.zeros((2, len(votes)))
        for kind in np.unique(kinds):
            own = kinds == kind
            share = np.stack([counts * (1 - right), counts * right])[:, own]
            log[:, own] += np.log((share.sum(1) + 2) / (share.sum() + 4))[:, None]
            for column in votes[own].T:
                rates = imagined + np.stack([share[:, column == v].sum(1) for v in (-1, 0, 1)], 1)
                log[:, own] += np.log(rates / rates.sum(1, keepdims=True))[:, column + 1]
        right = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
    return right


def fit(features: np.ndarray, right: np.ndarray, counts: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression on probabilities ``right``, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(rounds if len(features) else 0):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (counts * (p - right)) + ridge * weights
        bend = (features * (counts * p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(weights))
        weights -= np.clip(np.linalg.solve(bend, slope), -4, 4)
    return weights


def find_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``, by kind and start.

    A span has its ``kind``, ``start``, ``end``, and ``plain``: whether the kind's
    plain definition matches. The others were added by the classifier.
    """
    stores = Stores(docs.sparkSession, "personal-data")
    text = F.coalesce("text", F.lit(""))
    gates = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
             "card": text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}"), "phone": text.contains("+")}
    more = {"email": text.rlike(r"[\[(]at[\])]| at [A-Za-z0-9-]++(?:\.[A-Za-z0-9]| ?[\[(]dot| dot )"),
            "ip": text.rlike(r"[0-9A-Fa-f]:[0-9A-Fa-f]++:[0-9A-Fa-f]"), "card": gates["card"],
            "phone": text.rlike(r"[0-9][ .-][0-9]{4}"), "token": text.rlike("[0-9]"),
            "person": text.rlike(rf"(?:^|\W)(?:{'|'.join(GIVEN_NAMES)}) \p{{Lu}}")}
    raw = stores.keep(docs.select("doc_id", *[_matches(text, KINDS[k], gates[k]).alias(k) for k in KINDS],
                                  *[_matches(text, CANDIDATES[k], more[k]).alias(f"more_{k}") for k in CANDIDATES]))

    def of_kind(name: str, kind: str, plain: bool) -> Column:
        spans = F.transform(_placed(F.col(name)), lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["text"].alias("text"),
            s["before"].alias("before"), s["after"].alias("after"), F.lit(plain).alias("plain")))
        if plain or kind in ("card", "phone"):
            spans = F.filter(spans, lambda s: _accepted(kind, s["text"]))
        return F.coalesce(spans, F.array())

    def clear_of(spans: Column, taken: Column) -> Column:
        return F.filter(spans, lambda s: ~F.exists(taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))

    placed = stores.keep(raw.select("doc_id", F.concat(*[of_kind(k, k, True) for k in KINDS]).alias("plain"),
                                    *[of_kind(f"more_{k}", k, False).alias(k) for k in CANDIDATES]))
    # A candidate that overlaps a plain span or one of an earlier kind is the same thing seen twice.
    spans = F.col("plain")
    for kind in ("card", "phone", "email", "ip", "token", "person"):
        placed = placed.withColumn("plain", F.concat("plain", clear_of(F.col(kind), F.col("plain"))))
    judged = stores.keep(placed.select("doc_id", F.transform(spans, _judged).alias("spans")))

    columns = ["kind", *LABELERS, *SHAPE]
    cells = judged.select(F.explode("spans").alias("s")).groupBy(*[F.col(f"s.{c}").alias(c) for c in columns]).count()
    rows = sorted(tuple(r) for r in cells.collect())  # at most kinds x votes x shapes
    names = [*KINDS, *MORE]
    kinds = np.array([names.index(r[0]) for r in rows], int)
    values = np.array([r[1:-1] for r in rows], float).reshape(len(rows), len(columns) - 1)
    counts = np.array([r[-1] for r in rows], float)
    right = reliabilities(values[:, :len(LABELERS)].astype(int), kinds, counts)
    weights = fit(np.hstack([np.eye(len(names))[kinds], values]), right, counts)

    def chosen(span: Column) -> Column:
        total = F.get(F.array(*[F.lit(float(w)) for w in weights[:len(names)]]),
                      F.array_position(F.array(*map(F.lit, names)), span["kind"]).cast("int") - 1)
        for column, weight in zip(columns[1:], weights[len(names):]):
            total = total + span[column] * F.lit(float(weight))
        return span["plain"] | (total > 0)

    place = F.array_position(F.array(*map(F.lit, names)), F.col("s.kind"))
    order = F.transform(F.filter("spans", chosen), lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, names)), s["kind"]).alias("place"), s["start"].alias("start"), s["end"].alias("end"),
        s["kind"].alias("kind"), s["plain"].alias("plain")))
    return judged.select("doc_id", F.transform(F.array_sort(order), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["plain"].alias("plain"))).alias("spans"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of plain spans of each kind, their digest, and all spans as text."""
    plain = F.filter("spans", lambda s: s["plain"])

    def counted(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_spans(docs).select(
        "doc_id", *[counted(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
