"""The search for secrets against plain regular expressions; all secrets here are made up for the test."""

from __future__ import annotations

import random
import re

from flockstar.llm.secret_scan import RULES, find_secrets

PIECES = ["password", "PassWd", "secret", "token", "API_KEY", "apikey", "=", " : ", ":", '"', "'", "AKIA", "ABCDEF0123456789", "deadbeef" * 4, "abc/def+12", "x", "ken ",
          "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "ghp_", "xoxb-", "AIza", "eyJ", ".eyJ", "q" * 36, ".", "\n", "é", "𝒳", " the word order "]


def expected(text: str | None) -> list[tuple]:
    found = [(m.start(), rank, m.end(), rule.kind) for rank, rule in enumerate(RULES)
             for m in re.finditer(rule.pattern, text or "") if len(m.group(rule.group)) >= rule.least]
    return sorted(found)


def test_every_text_gets_the_spans_that_plain_expressions_find(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 25))) for _ in range(600)] + [None, ""]
    rows = [(None if k % 50 == 0 else k // 2, t) for k, t in enumerate(texts)]  # shared and missing ids
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), str(r["text"]), [tuple(s) for s in r["secrets"]]) for r in got) == sorted((str(i), str(t), expected(t)) for i, t in rows)
    assert sum(len(expected(t)) for t in texts) > 300


def test_texts_without_any_trigram_are_searched_too(spark):
    got = find_secrets(spark.createDataFrame([(1, "0123456789abcdef" * 2), (2, None)], "doc_id long, text string")).collect()
    assert {r["doc_id"]: [s["kind"] for s in r["secrets"]] for r in got} == {1: ["hex"], 2: []}
