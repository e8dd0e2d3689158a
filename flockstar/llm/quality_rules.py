"""Rule-based document quality, with DataFrame functions only.

Fixed rules reject texts that are very short or repeat themselves.  The rest is
judged by how far a text is from its language: the histograms of its character
classes and of common words are compared with those of all documents in that
language by the Jensen-Shannon distance.  In a language without a list of common
words, the character classes alone are compared.  Short texts, whose histograms
say little, and texts whose language is NULL are not judged this way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockstar.llm.staging import REST, stage, unpacked

#: Common words of the languages that are also compared by words.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "on", "was", "with", "as", "be", "by", "at", "this", "from", "are", "or", "an"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine", "als", "auch", "es"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par", "sur", "au", "pas", "plus", "avec", "il"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por", "un", "para", "con", "no", "una", "su", "al", "es", "lo", "como"],
}
N_COMMON = 22
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Character classes beside white space, symbols and all other characters.
CHARACTER_CLASSES = [r"\p{Ll}", r"\p{Lu}", r"\p{Nd}", r"[.,]", r"[!?]"]
RUN = 8

#: Texts with fewer words are not compared with their language.
LEAST_WORDS = 40
#: Languages with fewer texts to learn from are not known well enough to compare a text with.
LEAST_TEXTS = 10
#: Greatest distance from the language by characters, 0 to 1.
FARTHEST_CHARACTERS = 0.3
#: Greatest distance by common words, as a share of the distance of a text without any: for long texts, and what
#: chance adds in shorter ones, divided by the root of the number of words.
FARTHEST_WORDS, WORDS_BY_CHANCE = 0.4, 4.0


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and wherever ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def removed_length(text: Column, pattern: str) -> Column:
    """The length of ``text`` without the matches of ``pattern``."""
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def beside_next(values: Column, step: int, join: Callable[[Column, Column], Column]) -> Column:
    """``join(a, b)`` of each value and the one ``step`` places on; the last ``step`` have no partner and are left out."""
    size = F.greatest(F.size(values) - step, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), size), F.slice(values, F.lit(step + 1), size), join)


def repeated_run_words(words: Column) -> Column:
    """How many words lie in runs of eight words that occur twice or more in the text."""

    def covered(places: Column) -> Column:
        # each run covers eight words, or as many as there are up to the next run
        return F.aggregate(beside_next(places, 1, lambda a, b: F.least(b - a, F.lit(RUN))), F.lit(RUN), lambda total, n: total + n)

    def places_of_repeats(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        none = F.array().cast("array<int>")
        twins = bound(ordered, lambda o: beside_next(o, 1, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(none)))
        return F.sort_array(F.array_distinct(F.flatten(twins)))

    def count(runs: Column) -> Column:
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(bound(places_of_repeats(runs), covered))

    def doubled(step: int) -> Callable[[Column], Column]:
        return lambda runs: beside_next(runs, step, lambda a, b: F.xxhash64(a, b))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):  # runs of two, four, eight words
        hashes = bound(hashes, doubled(step))
    return F.coalesce(bound(hashes, count), F.lit(0)).cast("long")


def shares(h: Column) -> Column:
    """A histogram's parts of its total; NULLs if it is empty."""
    return bound(F.aggregate(h, F.lit(0.0), lambda total, n: total + n), lambda total: F.transform(h, lambda n: n / F.nullif(total, F.lit(0.0))))


def distance(a: Column, b: Column) -> Column:
    """The Jensen-Shannon distance of two histograms, 0 to 1; NULL if one is empty."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares(a), shares(b), lambda p, q: F.when(p.isNotNull() & q.isNotNull(), part(p, q) + part(q, p)))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, t: total + t) / 2, F.lit(0.0)))


def farthest_words(n_words: Column, without: Column) -> Column:
    """The greatest distance by common words; always below ``without``, that of a text without common words."""
    return without * F.least(F.lit(FARTHEST_WORDS) + WORDS_BY_CHANCE / F.sqrt(n_words), F.lit(0.999))


def measured(documents: DataFrame, with_text: bool) -> DataFrame:
    """The packed documents with ``language``, the counts of the fixed rules and the two histograms."""
    language = documents["lang"].cast("string") if "lang" in documents.columns else F.lit(None).cast("string")
    rest = [documents[c] for c in documents.columns if c not in ("doc_id", "text")]
    kept = {"doc_id": documents["doc_id"].cast("long"), "text": documents["text"].cast("string"), REST: F.struct(*rest, F.lit(None).alias("_"))}
    rows = documents.select(*[v.alias(k) for k, v in kept.items()], language.alias("language"))
    known_words = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])

    def of_text(text: Column) -> Column:
        words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        kinds = [removed_length(text, f"[^{c[1:-1]}]+" if c[0] == "[" else c.replace("p", "P", 1) + "+") for c in CHARACTER_CLASSES]
        return F.struct(bound(words, of_words).alias("words"), F.length(text).cast("long").alias("size"), removed_length(text, WHITE_SPACE).alias("word_chars"),
                        removed_length(text, f"[^{SYMBOLS}]+").alias("n_symbols"), F.array(*kinds).alias("kinds"),
                        bound(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"))

    def of_words(words: Column) -> Column:
        common = bound(known_words[F.col("language")], lambda known: bound(
            F.filter(F.transform(words, lambda w: F.lower(w)), lambda w: F.array_contains(known, w)),
            lambda found: F.concat(F.transform(known, lambda k: (F.size(found) - F.size(F.array_remove(found, k))).cast("double")),
                                   F.array((F.size(words) - F.size(found)).cast("double")))))
        return F.struct(F.size(words).cast("long").alias("n_words"), repeated_run_words(words).alias("n_repeat_words"),
                        F.when(F.col("language").isin(*COMMON_WORDS), common).alias("common"))

    def of_measures(m: Column) -> Column:
        rest = m["word_chars"] - m["n_symbols"] - F.aggregate(m["kinds"], F.lit(0).cast("long"), lambda total, n: total + n)
        characters = F.concat(m["kinds"], F.array(m["size"] - m["word_chars"], m["n_symbols"], F.greatest(rest, F.lit(0).cast("long"))))
        return F.struct(*[m["words"][c].alias(c) for c in ("n_words", "n_repeat_words", "common")], *[m[c].alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines")],
                        characters.cast("array<double>").alias("characters"))

    measures = bound(F.coalesce("text", F.lit("")), lambda text: bound(of_text(text), of_measures))
    return rows.select(*(["doc_id", "text", REST] if with_text else ["doc_id", REST]), "language", measures.alias("m"))


def judge(documents: DataFrame, with_text: bool = True) -> DataFrame:
    """The documents with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated runs
    of eight words.  ``kept``: that did not fail, and the text is not far from
    its language (column ``lang``), as far as that can be told.

    The picture of a language is the mean of its texts, each counted once whatever
    its length.  Texts that fail the fixed rules or are too short to be compared
    have no part in it.

    A NULL text has no words and fails.  Texts whose language is NULL are judged
    by the fixed rules alone.  Repeated rows are judged alike.  ``with_text`` False leaves the text out.
    """
    rows = stage(measured(documents, with_text), "quality-measures").select("*", "m.*").drop("m")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    usual = rows.where(F.col("language").isNotNull() & ~failed & (F.col("n_words") >= LEAST_WORDS)).select(
        "language", shares(F.col("characters")).alias("characters"), shares(F.col("common")).alias("common"))
    sums = [F.sum(F.col(c)[i]).alias(f"{c}_{i}") for c, n in (("characters", len(CHARACTER_CLASSES) + 3), ("common", N_COMMON + 1)) for i in range(n)]
    # one row for each language; without a list of common words, only its characters are known
    totals = usual.groupBy("language").agg(F.count("*").alias("texts"), *sums).where(F.col("texts") >= LEAST_TEXTS)
    references = totals.select("language", *[F.array(*[x for x in totals.columns if x.startswith(c + "_")]).alias(f"usual_{c}") for c in ("characters", "common")])
    no_common = F.array(*[F.lit(float(k == N_COMMON)) for k in range(N_COMMON + 1)])
    # stored, so that Spark knows its size: small as it is, it is broadcast, but not if there are very many languages
    references = stage(references.withColumn("without_common", distance(no_common, F.col("usual_common"))), "quality-languages")
    judged = rows.join(references, "language", "left").withColumns({
        "base_failed": failed, "far_characters": distance(F.col("characters"), F.col("usual_characters")),
        "far_words": distance(F.col("common"), F.col("usual_common"))})
    near = (F.col("n_words") < LEAST_WORDS) | (F.coalesce("far_characters", F.lit(0.0)) <= FARTHEST_CHARACTERS) & (
        F.coalesce(F.col("far_words") <= farthest_words(F.col("n_words"), F.col("without_common")), F.lit(True)))
    new = {c: F.col(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")}
    return unpacked(judged, [c for c in documents.columns if with_text or c != "text"], **new, kept=~F.col("base_failed") & near,
                    far_characters=F.col("far_characters"), far_words=F.col("far_words"))
