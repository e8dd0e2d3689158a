"""Toxicity of texts by a weighted finite-state grammar of clauses.

An insult or threat counts by how it is used.  Three small transducers read a
clause word by word: one remembers a target ("you"), one a negation, one reported
speech.  Composed, they tell for each insult or threat whether it is aimed,
denied, quoted or plain.  The insults themselves and the weight of each use are
learned from labelled documents; words are matched by their stem, so inflected
and unseen forms count too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstar.llm.staging import id_and_text, stage
from flockstar.llm.text_arrays import chunks, words_of

#: Labelled documents that the grammar is learned from, about, shared out among languages and labels.
TRAINING_ROWS = 20_000
#: Stems kept, at most, by strength of evidence.
MOST_STEMS = 3_000
#: Evidence that a stem needs, as a log likelihood ratio.  Some stems pass by chance; their weights stay small.
LEAST_EVIDENCE = 8.0
#: Texts of usual toxicity that are added to a stem's own, so that rare stems weigh less.
SHRINKAGE = 2.0
SHORTEST_STEM, LONGEST_STEM = 4, 8

OTHER, TARGET, NEGATION, REPORT, INSULT, THREAT = range(6)
#: Words that set the state of a clause, in English, German, French and Spanish.
GRAMMAR_WORDS = {
    TARGET: "you your you're u du dich dir dein deine ihr euch tu toi te vous ton votre tú ti usted ustedes vosotros",
    NEGATION: "not never no isn't aren't wasn't don't nicht kein keine nie pas jamais aucun non nunca jamás ningún",
    REPORT: "said says wrote called quoted claims sagte schrieb nannte behauptet dit écrit appelé dijo escribió llamó",
    THREAT: "kill hurt destroy murder töten umbringen vernichten tuer détruire matar destruir",
}
CLASS_OF = {word: kind for kind, words in GRAMMAR_WORDS.items() for word in words.split()}

#: How many words a setting lasts; a clause end clears all.
REACH = {TARGET: 5, NEGATION: 3, REPORT: 12}


class Transducer:
    """States, ``step[state][class]``, and the mark it puts on an insult or threat read in each state."""

    def __init__(self, step: list[list[int]], mark: list[int]):
        self.step, self.mark = step, mark

    def __mul__(self, other: Transducer) -> Transducer:
        """Both at once: the states are pairs, the marks are joined."""
        n = len(other.step)
        step = [[a[k] * n + b[k] for k in range(len(a))] for a in self.step for b in other.step]
        return Transducer(step, [a | b for a in self.mark for b in other.mark])


def remembers(kind: int, bit: int) -> Transducer:
    """Marks what follows a word of class ``kind`` within its reach."""
    reach = REACH[kind]
    return Transducer([[reach if k == kind else max(state - 1, 0) for k in range(6)] for state in range(reach + 1)],
                      [0] + [1 << bit] * reach)


GRAMMAR = remembers(TARGET, 0) * remembers(NEGATION, 1) * remembers(REPORT, 2)
USES = 8  # combinations of aimed, denied and quoted

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE = re.compile(r"[.!?;:\n]+")


def stems(word: str) -> list[str]:
    return [word[:k] for k in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1)]


def uses(text: str, lexicon: dict[str, float], roots: re.Pattern) -> np.ndarray:
    """For each use the summed weight of insults, then the number of threats, and the weight of the strongest insult."""
    out = np.zeros(2 * USES + 1)
    for clause in _CLAUSE.split(text.lower()):
        if not roots.search(clause):
            continue
        state = 0
        for word in _WORD.findall(clause):
            kind = CLASS_OF.get(word, OTHER)
            weight = max((lexicon.get(s, 0.0) for s in stems(word)), default=0.0)
            if weight or kind == THREAT:
                out[GRAMMAR.mark[state] + (0 if weight else USES)] += weight or 1
                out[-1] = max(out[-1], weight)
            state = GRAMMAR.step[state][INSULT if weight else kind]
    out[:-1] = np.log1p(out[:-1])
    return out


def _roots(lexicon: dict[str, float]) -> re.Pattern:
    """Finds clauses that may hold an insult or threat: words that begin as one does."""
    begin = sorted({w[:SHORTEST_STEM] for w in [*lexicon, *GRAMMAR_WORDS[THREAT].split()]})
    return re.compile(r"\b(?:" + "|".join(map(re.escape, begin)) + ")")


def learn_lexicon(labelled: DataFrame) -> list[dict[str, float]]:
    """Stems that mark toxic texts, with their weight: how much likelier they make the label.

    The first two lexicons are for the texts learned from, clean and toxic: each
    stem is weighed without the text itself, so that it doesn't seem surer than
    it is in new texts.  The third is for all other texts.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            names, toxic = [], []
            for text, label in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                own = {s for w in set(_WORD.findall((text or "").lower())) for s in stems(w)}
                names += own
                toxic += [label] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(toxic, pa.int32())], ["stem", "toxic"])

    size = labelled.agg(F.sum("toxic"), F.count("*")).first()
    share = min(max((size[0] or 0) / max(size[1], 1), 1e-6), 1 - 1e-6)
    counts = labelled.select("text", "toxic").mapInArrow(found, "stem string, toxic int").groupBy("stem").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).where("a >= 4")
    rate = F.col("a") / (F.col("a") + F.col("b"))
    evidence = F.col("a") * F.log(rate / share) + F.when(F.col("b") > 0, F.col("b") * F.log((1 - rate) / (1 - share))).otherwise(0)
    strong = counts.withColumn("evidence", evidence).where((rate > 0.8) & (F.col("evidence") >= LEAST_EVIDENCE))
    rows = strong.orderBy(F.desc("evidence"), "stem").limit(MOST_STEMS).select("stem", "a", "b").collect()

    def weight(a: int, b: int) -> float:
        odds = (a + SHRINKAGE * share) / (max(b, 0) + SHRINKAGE * (1 - share))
        return max(math.log(odds * (1 - share) / share), 0.0)

    return [{r["stem"]: weight(r["a"] - toxic, r["b"] - clean) for r in rows} for clean, toxic in ((1, 0), (0, 1), (0, 0))]


def draw_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """About :data:`TRAINING_ROWS` labels: ``doc_id``, ``toxic`` and ``stands_for``, how many labels each one stands for.

    Every language (column ``lang`` of the documents, if there is one) and label
    gets an equal part, or all it has if that is less, so rare languages are
    learned from as well.  Labels are drawn by a hash of the doc_id.
    """
    language = F.coalesce(documents["lang"].cast("string"), F.lit("")) if "lang" in documents.columns else F.lit("")
    languages = documents.select(documents["doc_id"].cast("long").alias("doc_id"), language.alias("language"))
    given = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    known = stage(given.join(languages, "doc_id").groupBy("doc_id", "toxic").agg(F.min("language").alias("language")), "toxicity-labels")
    groups = known.groupBy("language", "toxic").agg(F.count("*").alias("size"))  # a few rows
    left, part = TRAINING_ROWS, 0.0
    sizes = sorted(r["size"] for r in groups.collect())
    for k, size in enumerate(sizes):
        part = left / (len(sizes) - k)
        left -= min(size, part)
        if size > part:
            break
    else:
        part = float(max(sizes, default=1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    return known.join(F.broadcast(groups), ["language", "toxic"]).where(place * F.col("size") < part).select(
        "doc_id", "toxic", F.greatest(F.col("size") / part, F.lit(1.0)).alias("stands_for"))


def fit_weights(x: np.ndarray, y: np.ndarray, count: np.ndarray, penalty: float = 0.1, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method, each row counted ``count`` times; the last weight is the constant."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (count * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (count * (y - p)) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, of every document.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) of the documents to learn
    from; :func:`draw_labels` says which are used.  Scores depend on the text alone.  A NULL or empty text gets the
    score of a text without insults; repeated rows get equal scores.
    """
    chosen = draw_labels(documents, labels)
    rows = id_and_text(documents)
    labelled = stage(rows.join(F.broadcast(chosen), "doc_id"), "toxicity-labelled")
    *own, lexicon = learn_lexicon(labelled)
    roots = _roots(lexicon)
    listed = pa.list_(pa.float64())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            found = [uses(t or "", own[toxic], roots) for t, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("toxic"), part.column("stands_for"), pa.array(found, listed)], ["toxic", "stands_for", "x"])

    # a few numbers for each training row
    known = labelled.select("text", "toxic", "stands_for").mapInArrow(features, "toxic int, stands_for double, x array<double>").toPandas()
    weights = fit_weights(np.array(known["x"].tolist()).reshape(-1, 2 * USES + 1), known["toxic"].to_numpy(float), known["stands_for"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            x = np.array([uses(t or "", lexicon, roots) for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30))))], ["doc_id", "score"])

    return rows.mapInArrow(score, "doc_id long, score double")
