"""Rule-based document filter: counts of a text, and how far its make-up lies
from ordinary text of a known language.

Two histograms describe a document: its characters by class (lower case,
capitals, digits, sentence marks, symbols, letters beyond ASCII) and its words
(function words of four languages, and all others). Each language of the table
has a reference histogram of either kind, the mean over the different documents
tagged with it. Tags of few documents have none, so that no text is measured
against itself. The Jensen-Shannon distance (base 2, from 0 to 1) to the nearest
reference decides: boilerplate tables, shouting and symbol noise lie far from all.

Everything is built-in column expressions, one pass over the texts; only one
narrow row per document is stored between the passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.stores import Stores

# Frequent function words by language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "den", "das", "von", "zu", "mit", "ist", "nicht"],
    "en": ["the", "of", "and", "to", "is", "that", "for", "it", "with", "was"],
    "es": ["el", "los", "que", "y", "las", "por", "con", "una", "del", "se"],
    "fr": ["le", "les", "et", "des", "est", "dans", "pour", "sur", "qui", "au"],
}
FUNCTION_WORDS = [w for words in COMMON_WORDS.values() for w in words]
WORD_BINS = [*COMMON_WORDS, "other"]
# A language whose texts hold a smaller share of these words is not judged by them.
LEAST_FUNCTION = 0.07

# Character classes, as the characters that do NOT belong to each.
OUTSIDE = {
    "capitals": r"[^A-Z]++",
    "digits": r"[^0-9]++",
    "marks": r"[^.,;:!?'\"()-]++",
    "symbols": r"[^#*$%&|<>]++",
    "beyond_ascii": r"[\x00-\x7F]++",
}
CLASS_BINS = ["small", *OUTSIDE]


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside 3-word windows found twice or more.

    Each window becomes one number, hash bits above its position, so that
    sorting plain numbers puts equal windows side by side. The position takes
    as many bits as the text needs; neighbours that agree on the remaining
    hash bits are then compared word by word.
    """
    words, bits, ordered, n = F.col("_words"), F.col("_bits"), F.col("_ordered"), F.size("_words")

    def position(x: Column) -> Column:
        top = F.call_function("shiftleft", F.call_function("shiftright", x, bits), bits)
        return (x - top).cast("int")

    def equal_windows(pair: Column) -> Column:
        return ((F.call_function("shiftright", pair.a.bitwiseXOR(pair.b), bits) == 0)
                & (F.slice(words, position(pair.a) + 1, 3) == F.slice(words, position(pair.b) + 1, 3)))

    df = df.withColumn("_bits", F.length(F.bin(n)))
    df = df.withColumn("_ordered", F.when(n >= 4, F.sort_array(F.transform(
        F.sequence(F.lit(0), n - 3), lambda i: F.call_function("shiftleft", F.xxhash64(
            F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), bits) + i))))
    df = df.withColumn("_pairs", F.arrays_zip(
        F.slice(ordered, F.lit(1), n - 3).alias("a"), F.slice(ordered, F.lit(2), n - 3).alias("b")))
    df = df.withColumn("_repeated", F.filter("_pairs", equal_windows))
    covered = F.flatten(F.transform("_repeated", lambda pair: F.array(
        *[position(x) + k for x in (pair.a, pair.b) for k in range(3)])))
    return df.withColumn("n_repeat_words", F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long"))


def text_counts(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Each row of ``docs(text, lang, ...)`` packed in ``doc``, with its counts and both histograms."""
    body, words, rest = F.col("_text"), F.col("_words"), F.col("_rest")
    df = docs.select(F.struct(*[docs[c] for c in docs.columns if c in (carry or docs.columns)]).alias("doc"),
                     "lang", F.coalesce("text", F.lit("")).alias("_text"))
    df = df.select("*", F.array_remove(F.split(body, r"\s+"), "").alias("_words"),
                   F.regexp_replace(body, r"[a-z\s]++", "").alias("_rest"))
    df = _with_repeated_words(df)
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"\S"))
    df = df.select(
        "doc", "lang", F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        lines.alias("_lines"), "n_repeat_words", F.length(rest).alias("_n_rest"),
        F.filter(F.transform(words, F.lower), lambda w: w.isin(FUNCTION_WORDS)).alias("_common"),
        *[F.length(F.regexp_replace(rest, out, "")).cast("long").alias(c) for c, out in OUTSIDE.items()])

    def among(known: list[str]) -> Column:
        return F.size(F.filter("_common", lambda w: w.isin(known))).cast("long")

    return df.select(
        "doc", "lang", "n_words", "word_chars", F.col("symbols").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.array(F.col("word_chars") - F.col("_n_rest"), *OUTSIDE).alias("classes"),
        F.array(*map(among, COMMON_WORDS.values()), F.col("n_words") - F.size("_common")).alias("common"))


def _divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms (arrays of shares), base 2."""
    def half(a: Column, b: Column) -> Column:
        terms = F.zip_with(a, b, lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0))
        return F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)
    return F.sqrt(F.greatest((half(p, q) + half(q, p)) / 2, F.lit(0.0)))


def _shares(histogram: Column) -> Column:
    total = F.aggregate(histogram, F.lit(0).cast("long"), lambda t, x: t + x)
    return F.transform(histogram, lambda x: F.when(total > 0, x / total).otherwise(0.0))


def _beyond(distance: str, limit: float, spread: float) -> Column:
    """Whether a distance exceeds ``limit``, widened for short texts: what chance adds to its square falls with the words."""
    return F.coalesce((F.col(distance) ** 2 - limit**2) * F.col("n_words") > spread, F.lit(False))


def language_references(counts: DataFrame, min_words: int = 50, least_docs: int = 20, most: int = 1000) -> DataFrame:
    """``ref_lang``, ``ref_docs`` and the two mean histograms of each language tag.

    Documents of fewer than ``min_words`` words don't count, and equal ones count
    once. A tag needs ``least_docs`` of them; of more than ``most`` tags the most
    frequent have references.
    """
    def mean(name: str, bins: list[str]) -> Column:
        return F.array(*[F.avg(F.get(name, F.lit(i))) for i in range(len(bins))]).alias(f"ref_{name}")
    different = counts.where(F.col("lang").isNotNull() & (F.col("n_words") >= min_words)).select("lang", "classes", "common").distinct()
    return (different.select(F.col("lang").alias("ref_lang"), _shares(F.col("classes")).alias("classes"), _shares(F.col("common")).alias("common"))
            .groupBy("ref_lang").agg(F.count("*").alias("ref_docs"), mean("classes", CLASS_BINS), mean("common", WORD_BINS))
            .where(F.col("ref_docs") >= least_docs).orderBy(F.desc("ref_docs"), "ref_lang").limit(most))


def judge(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, max_class_distance: float = 0.17,
          max_word_distance: float = 0.16, carry: list[str] | None = None, references: DataFrame | None = None) -> DataFrame:
    """One row per document: its columns (or those named in ``carry``) packed in
    ``doc``, its counts, and ``kept``.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more
    than ``max_repeated`` of their words in repeated 3-word windows. Of the
    others, a text is kept if its character classes lie within
    ``max_class_distance`` of a reference and its function words within
    ``max_word_distance``, both limits being wider for short texts. A text is
    compared with its own language, where that has a reference, and with the
    usual ones of like script (those of a hundredth of all documents or more),
    so a wrong or rare tag neither saves nor condemns it. ``references``, made by
    ``language_references`` from a trusted corpus, replaces those of ``docs``.

    NULL and empty texts have no words and fail. Rows are judged one by one, so
    repeated rows and ids give repeated results. Where there is no reference, the
    distance is NULL and the base rules decide. A task holds one text at a time,
    split into words.
    """
    stores = Stores(docs.sparkSession, "quality-rules")
    counts = stores.keep(text_counts(docs, carry))
    references = (language_references(counts, min_words) if references is None else references).agg(
        F.collect_list(F.struct("ref_lang", "ref_docs", "ref_classes", "ref_common")).alias("refs"))
    references = references.withColumn("usual", F.aggregate("refs", F.lit(0).cast("long"), lambda n, r: n + r.ref_docs) / 100)

    def like_script(ref: Column) -> Column:
        beyond = CLASS_BINS.index("beyond_ascii")
        return F.abs(F.get(ref.ref_classes, F.lit(beyond)) - F.get("_classes", F.lit(beyond))) < 0.5

    own = F.filter("refs", lambda r: F.coalesce(r.ref_lang == F.col("lang"), F.lit(False))
                   | ((r.ref_docs >= F.col("usual")) & like_script(r)))
    nearest = F.array_min(F.transform("_own", lambda r: _divergence(F.col("_classes"), r.ref_classes)))
    # A language that uses few of the listed words says nothing about them.
    nearest_words = F.array_min(F.transform("_own", lambda r: F.when(
        F.get(r.ref_common, F.lit(len(COMMON_WORDS))) <= 1 - LEAST_FUNCTION, _divergence(F.col("_common"), r.ref_common))))
    judged = (counts.join(F.broadcast(references))
              .withColumns({"_classes": _shares(F.col("classes")), "_common": _shares(F.col("common"))})
              .withColumn("_own", own)
              .withColumns({"class_distance": nearest, "word_distance": nearest_words,
                            "base_failed": (F.col("n_words") < min_words)
                            | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))}))
    # One number, address or token of 50 characters must not decide over a short text.
    strange = (_beyond("class_distance", max_class_distance, 6.0)
               | _beyond("word_distance", max_word_distance, 0.8))
    return judged.select(
        "doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~strange).alias("kept"), "class_distance", "word_distance")


def without_rejected(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep."""
    return judge(docs).where("kept").select("doc.*")
