"""Every pipeline stage on small made-up rows with columns named like those that the operators add."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from flockstar.llm.quality_rules import judge

SCHEMA = "doc_id long, text string, lang string, n_chars long, n_words string, kept string, secrets string, _row string, number string, others string"


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    common = ["the", "and", "of", "to", "in", "is", "that", "it", "was", "for"]
    return " ".join(draw.choice(common) if k % 2 else "".join(draw.choice("aeinorst") for _ in range(6)) for k in range(words)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    texts = {k: sentence(k, 60) for k in range(20)}
    texts[20] = texts[3]
    texts[21] = "too short"
    texts[22] = sentence(22, 30) + " " + texts[5].rsplit(" ", 30)[0] + " " + sentence(23, 30)
    texts[23] = sentence(24, 60) + " password = abcdefgh12345"  # an invented password
    rows = [(k, t, "en", 0, *[f"{c}{k}" for c in "abcdef"]) for k, t in texts.items()] + [(None, texts[3], "en", 0, *"abcdef"), (30, None, None, None, *[None] * 6)]
    return spark.createDataFrame(rows, SCHEMA), texts


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def unchanged(row, k):
    return tuple(row)[4:] == tuple(f"{c}{k}" for c in "abcdef")


def test_each_stage_does_its_work_and_keeps_other_columns(spark, docs):
    table, texts = docs
    good = by_id(pipeline.drop_poor_texts(spark, table, ""))
    assert set(good) == {*range(21), 22, 23, None}
    single = by_id(pipeline.drop_near_duplicates(spark, table.where("text is not null"), ""))
    assert set(single) == {*range(20), 21, 22, 23}
    cut = by_id(pipeline.drop_repeated_passages(spark, table, ""))
    assert len(cut) == len(texts) + 2 and cut[20]["text"] == "" and cut[7]["text"] == texts[7]
    assert cut[22]["text"] == sentence(22, 30) + " " + sentence(23, 30) and cut[22]["n_chars"] == len(cut[22]["text"])
    masked = by_id(pipeline.mask_secrets(spark, table, ""))
    assert masked[23]["text"] == sentence(24, 60) + " [secret]" and masked[1]["text"] == texts[1]
    packed = pipeline.pack(spark, table, "")
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == {*texts, 30, None}
    for result in (good, single, cut, masked):
        assert all(unchanged(r, k) for k, r in result.items() if k not in (None, 30))
    for stage in (pipeline.drop_poor_texts, pipeline.drop_near_duplicates, pipeline.drop_repeated_passages, pipeline.mask_secrets):
        assert stage(spark, table.limit(0), "").count() == 0


def test_one_long_junk_text_does_not_spoil_its_language(spark):
    junk = " ".join(f"{k}{k + 1}#%" for k in range(50_000))
    rows = [(k, sentence(k, 60), "en") for k in range(20)] + [(99, junk, "en"), (100, junk[:900], "xx")]
    kept = {r["doc_id"] for r in judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
    assert {*range(20)} <= kept and 99 not in kept
