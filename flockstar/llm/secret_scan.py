"""Search for secrets in texts through a trigram index, with DataFrame functions only.

Each rule is a regular expression.  From it a Boolean query on trigrams is
derived that every matching text must meet.  An inverted index lists the
documents of each trigram that some query names; intersecting these lists
leaves few candidates, on which the expression is run.  A rule without
mandatory trigrams is run on every text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockstar.llm.quality_rules import bound
from flockstar.llm.staging import REST, id_and_text, packed, stage, unpacked


class Rule(NamedTuple):
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
]
MORE_RULES = [
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
]
RULES = BASE_RULES + MORE_RULES

#: A character class with more members ends a literal.
_WIDEST_CLASS = 8


def literals(pattern: str) -> list[list[str]]:
    """Strings that every match holds: one of each inner list, in lower case."""
    found, current = [], [""]

    def close() -> None:
        nonlocal current
        if min(map(len, current)) >= 3:
            found.append(current)
        current = [""]

    def walk(items) -> None:
        nonlocal current
        for op, value in items:
            name = str(op)
            if name == "LITERAL":
                current = [s + chr(value).lower() for s in current]
            elif name == "SUBPATTERN":
                walk(value[3])
            elif name == "BRANCH" and (options := [fixed(b) for b in value[1]]) and all(options):
                current = [s + o for s in current for option in options for o in option]
            elif name == "MAX_REPEAT" and value[:2] == (0, 1) and (option := fixed(value[2])):
                current = [s + o for s in current for o in ["", *option]]
            elif name == "IN" and len(value) <= _WIDEST_CLASS and all(str(o) == "LITERAL" for o, _ in value) and len(current) == 1:
                current = [s + chr(c).lower() for s in current for _, c in value]
            else:
                close()

    def fixed(items) -> list[str]:
        """All strings a part of the pattern can match, if they are few and plain."""
        out = [""]
        for op, value in items:
            if str(op) == "LITERAL":
                out = [s + chr(value).lower() for s in out]
            elif str(op) == "MAX_REPEAT" and value[:2] == (0, 1) and (option := fixed(value[2])):
                out = [s + o for s in out for o in ["", *option]]
            else:
                return []
        return out

    walk(re._parser.parse(pattern))
    close()
    return found


def trigram_queries(rules: list[Rule]) -> dict[int, list[list[set[str]]]]:
    """For each rule with mandatory trigrams: all of its clauses must hold, each by one of its sets of trigrams."""
    out = {}
    for k, rule in enumerate(rules):
        if clauses := [[{s[i:i + 3] for i in range(len(s) - 2)} for s in options] for options in literals(rule.pattern)]:
            out[k] = clauses
    return out


def trigram_index(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """``trigram`` and ``doc_id`` of every document that holds it in either case, ordered by trigram."""
    text = F.lower("text")
    held = bound(text, lambda t: F.filter(F.array(*map(F.lit, trigrams)), lambda g: F.contains(t, g)))
    return id_and_text(documents).select("doc_id", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, queries: dict[int, list[list[set[str]]]]) -> DataFrame:
    """``candidate`` (a doc_id) and the ``rules`` whose trigram queries it meets."""
    terms = sorted({g for clauses in queries.values() for options in clauses for o in options for g in o})
    # the lists are intersected by document: a bit for each trigram it holds
    number = F.create_map(*[x for i, g in enumerate(terms) for x in (F.lit(g), F.lit(i))])
    words = range(-(-len(terms) // 62))
    bits = index.select("doc_id", number[F.col("trigram")].alias("n")).groupBy("doc_id").agg(*[
        F.bit_or(F.when(F.floor(F.col("n") / 62) == w, F.expr(f"shiftleft(1L, n % 62)")).otherwise(F.lit(0).cast("long"))).alias(f"bits_{w}") for w in words])

    def holds(option: set[str]) -> Column:
        out = F.lit(True)
        for w in words:
            if mask := sum(1 << terms.index(g) % 62 for g in option if terms.index(g) // 62 == w):
                out &= F.col(f"bits_{w}").bitwiseAND(F.lit(mask)) == mask
        return out

    def met(clauses: list[list[set[str]]]) -> Column:
        out = F.lit(True)
        for options in clauses:
            some = F.lit(False)
            for option in options:
                some |= holds(option)
            out &= some
        return out

    rules = F.array_compact(F.array(*[F.when(met(clauses), F.lit(k)) for k, clauses in queries.items()]))
    return bits.select(F.col("doc_id").alias("candidate"), rules.alias("rules")).where(F.size("rules") > 0)


def leading_trigrams(index: DataFrame, queries: dict[int, list[list[set[str]]]]) -> list[str]:
    """A few rare trigrams of which every candidate holds at least one.

    For each rule, the clause with the shortest lists in the index, and of each of its sets
    the rarest trigram.  Only as many counts as the rules have trigrams are collected.
    """
    documents = {r["trigram"]: r["count"] for r in index.groupBy("trigram").count().collect()}
    leading: set[str] = set()
    for clauses in queries.values():
        rarest = [[min(sorted(option), key=lambda g: documents.get(g, 0)) for option in options] for options in clauses]
        leading |= set(min(rarest, key=lambda found: sum(documents.get(g, 0) for g in found)))
    return sorted(g for g in leading if g in documents)


SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def spans(text: Column, rank: int, rule: Rule) -> Column:
    """The matches of a rule from left to right, in code points; the end is exclusive."""
    pattern = F.lit(rule.pattern)
    none = F.array().cast(f"array<{SPAN}>")

    def places(found: Column) -> Column:
        # what lies between the matches tells where they are
        between = F.split(text, rule.pattern, -1)
        sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
        start = F.struct(F.lit(0).alias("at"), none.alias("out"))

        def add(state: Column, step: Column) -> Column:
            begin = state["at"] + step["gap"]
            end = begin + step["size"]
            span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
            return F.struct(end.alias("at"), F.when(step["kept"] >= rule.least, F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"))

        steps = F.zip_with(F.zip_with(found, between, lambda m, gap: F.struct(F.length(m).alias("size"), F.length(gap).alias("gap"))), sizes,
                           lambda s, kept: F.struct(s["size"].alias("size"), s["gap"].alias("gap"), kept.alias("kept")))
        return F.aggregate(F.filter(steps, lambda s: s["size"].isNotNull()), start, add, lambda state: state["out"])

    return bound(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(F.size(found) > 0, places(found)).otherwise(none))


def find_secrets(documents: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """The documents with ``secrets``: the spans that the rules find, by start and then in the order of the rules.

    A NULL or empty text has none.  Rows that share a doc_id, and rows without
    one, are searched like any other.  Only texts that hold one of the leading
    trigrams are joined with the candidates, so all others stay where they are.
    """
    queries = trigram_queries(rules)
    terms = sorted({g for clauses in queries.values() for options in clauses for o in options for g in o})
    index = stage(trigram_index(documents, terms), "secret-trigrams")
    likely = candidates(index, queries)
    rows, leading = packed(documents), F.array(*map(F.lit, leading_trigrams(index, queries))).cast("array<string>")
    leads = F.coalesce(bound(F.lower("text"), lambda t: F.exists(leading, lambda g: F.contains(t, g))), F.lit(False))
    led = rows.where(leads)
    joined = led.join(likely, led["doc_id"].eqNullSafe(likely["candidate"]), "left").drop("candidate").unionByName(
        rows.where(~leads).withColumn("rules", F.lit(None).cast("array<int>")))
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast(f"array<{SPAN}>")
    found = [F.when(F.array_contains("rules", k), spans(text, k, rule)).otherwise(none) if k in queries else spans(text, k, rule)
             for k, rule in enumerate(rules)]
    return unpacked(joined.withColumn("_found", F.sort_array(F.concat(*found))), documents.columns, secrets=F.col("_found"))


def masked(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """``text`` with each span replaced by ``mask``; spans that overlap are masked together."""

    def add(state: Column, s: Column) -> Column:
        apart = s["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(apart, F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"]).alias("out"))

    whole = F.aggregate(secrets, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
                        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, whole).otherwise(text)


def as_text(secrets: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
