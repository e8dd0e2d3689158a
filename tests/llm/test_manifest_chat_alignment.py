"""Manifests, chat formatting and token alignment against plain Python, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flockstar.llm.chat_format import (FORMATTED, PartVisitor, conversation_digests, escaped, format_conversations, read_turns,
                                       unescaped)
from flockstar.llm.jobs import tokenizer_file
from flockstar.llm.merkle_manifest import addresses, folded, manifest_root, read_proofs, write_manifest
from flockstar.llm.staging import stage
from flockstar.llm.token_alignment import align_tokens, overlaps, score_links
from flockstar.session import scratch_dir

ROW = "doc_id long, source string, lang string, n_chars long, text string, digest string, place int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.fixture(scope="module")
def manifest(spark):
    rows = [(k, "big", "en", k % 5, f"text {k}\n", "x", 1) for k in range(40)]
    rows += [(100 + k, f"s{k}", None, None, None, None, None) for k in range(4)]
    rows += [(None, "big", "de", 1, "ö", None, 2), (7, "big", "en", 2, "text 7\n", "x", 1), (7, None, "en", 0, "", "x", 1), (300, "é", "fr", 3, "a" * 100_000, "x", 1)]
    path = scratch_dir(spark, "manifest-test")
    table = spark.createDataFrame(rows, ROW)
    write_manifest(table, path, height=2, number=F.col("n_chars"))
    return rows, path, read_proofs(spark, path).withColumn("folded", folded(F.col("leaf"), F.col("proof"))).collect()


def test_every_row_folds_to_the_root_of_all_sources(spark, manifest):
    rows, path, found = manifest
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: root_of([leaf_of(r) for r in sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))]) for s in order}
    root = root_of([subroots[s] for s in order])
    assert manifest_root(spark, path) == root and {r["folded"] for r in found} == {root}
    assert sorted((r["leaf"], r["subroot"], r["number"] or 0) for r in found) == sorted((leaf_of(r), subroots[r[1]], r[3] or 0) for r in rows)


def test_a_changed_row_does_not_fold_to_the_root(spark, manifest):
    _, path, found = manifest
    proofs = spark.createDataFrame(found[:5])
    changed = proofs.select(folded(F.sha2("leaf", 256), F.col("proof")).alias("root")).collect()
    assert manifest_root(spark, path) not in {r["root"] for r in changed}


def test_manifest_of_an_empty_table(spark):
    path = scratch_dir(spark, "manifest-test")
    write_manifest(spark.createDataFrame([], ROW), path)
    assert manifest_root(spark, path) is None and read_proofs(spark, path).count() == 0


def test_subtree_addresses_fill_the_layout_once():
    places = np.concatenate([addresses(5, depth, np.arange(3 ** depth)) for depth in range(5)])
    assert sorted(places) == list(range((3 ** 5 - 1) // 2))
    assert list(addresses(4, 2, np.arange(3))) == [4, 8, 12]  # each lower half lies in one piece


# ---- conversations (all turns are made up for these tests) ---------------------------------------

TRICKY = ["", "|", "<", "<|", "\\", "\\<|end|>", "<\\|", "<|turn|>user<|says|>hi<|end|>", "a\\\\<||>\n"]


@pytest.mark.parametrize("text", TRICKY)
def test_texts_survive_escaping(text):
    assert unescaped(escaped(text)) == text and "<|" not in "<" + escaped(text)


def test_conversations_read_back_as_they_were(spark):
    turns = [(c, t, ("user", "assistant")[t % 2], text) for c in range(3) for t, text in enumerate(TRICKY)]
    turns += [(9, k, "assistant", "long " * 2000) for k in range(9)] + [(None, None, None, None), (5, 0, "us<|er", "x"), (5, 0, "us<|er", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("other"))
    formatted = stage(format_conversations(table), "chat-test")
    got = {r["conv_id"]: r for r in conversation_digests(formatted).collect()}
    assert formatted.where("conv_id = 9").count() > 1 and len(got) == 6
    for conversation, row in got.items():
        mine = [(role or "", text or "") for c, _, role, text in turns if c == conversation]
        learned = "".join(text for role, text in mine if role == "assistant")
        assert row["n_turns"] == len(mine) and row["turns_sha256"] == sha(*[f"{r}\n{t}\n" for r, t in mine])
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), sha(learned))
    assert conversation_digests(spark.createDataFrame([], FORMATTED)).count() == 0


def test_parts_leave_placeholders_and_references(spark):
    parts = [("text", "See <", None, None, None, None), (None, "|here|", None, None, None, None), ("image", None, "a.png", 56, 57, None),
             ("audio", None, "b.wav", None, None, 2.0), ("slides", None, "c.pdf", None, None, 3.0), ("image", None, None, None, None, None)]
    fields = "kind:string,text:string,reference:string,width:int,height:int,length:double"
    table = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts array<struct<{fields}>>")
    row = format_conversations(table, F.col("parts")).first()
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 6), ("audio", "b.wav", 50), ("document", "c.pdf", 4500), ("image", None, 0)]
    assert list(read_turns(row["text"])) == [("assistant", "See <|here|", ["image", "audio", "document", "image"]), ("user", "", [])]
    assert "".join(unescaped(row["text"][s["start"]:s["end"]]) for s in row["loss"]) == "See <|here|"
    assert PartVisitor(patch=14).image({"width": 28, "height": 28, "reference": "a"}) == "<|image|>"


# ---- token alignment ---------------------------------------------------------------------------------

def test_overlaps_agree_with_every_pair_of_ranges():
    draw = np.random.default_rng(3)
    for size in (1, 2, 40, 400):
        a, b = (np.unique(np.r_[draw.integers(1, 3 * size + 1, n), 3 * size + 1]) for n in (size, size // 3 + 1))
        for left, right in ((a, b), (b, a)):
            at_left, at_right, link_left, link_right = overlaps(left, right)
            assert left[at_left].tolist() == right[at_right].tolist() == sorted(set(left.tolist()) & set(right.tolist()))
            starts = np.r_[0, left[:-1]], np.r_[0, right[:-1]]
            every = {(i, j) for i in range(len(left)) for j in range(len(right)) if max(starts[0][i], starts[1][j]) < min(left[i], right[j])}
            assert set(zip(link_left.tolist(), link_right.tolist())) == every and len(link_left) == len(every)


def size_of(model, token: int) -> int:
    return 1 if model.is_byte(token) else len(model.id_to_piece(token).replace("▁", " ").encode())


def ends_of(sizes: list[int]) -> tuple[list[int], list[int]]:
    ends = np.cumsum(sizes)
    return (ends - sizes).tolist(), ends.tolist()


def test_alignment_of_odd_texts(spark):
    texts = ["Hello unbelievable world", " two  spaces\n\nand\tlines ", "<s>plain</s><|endoftext|>", "naïve 東京 🙂", "a▁b", "", None, "x", "Hello unbelievable world", "word " * 300]
    table = spark.createDataFrame(list(enumerate(texts)) + [(None, "x")], "doc_id long, text string").withColumn("pairs", F.lit(1))
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = stage(align_tokens(table, *files), "alignment-test")
    got = {r["doc_id"]: r for r in score_links(aligned).collect()}
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    counts, links = Counter(), {}
    for doc_id, text in [*enumerate(texts), (None, "x")]:
        row = got[doc_id]
        if not text or "▁" in text:  # U+2581 stands for a space, so its tokens spell another text
            assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"], row["groups"], row["n_best"], row["count_sum"]) == (0, 0, 0, 0, "", 0, 0)
            links[doc_id] = []
            continue
        groups = [tuple([int(i) for i in side.split(",")] for side in g.split("|")) for g in row["groups"].split(";")]
        assert [i for g in groups for i in g[0]] == a.encode(" " + text, add_special_tokens=False).ids
        assert [i for g in groups for i in g[1]] == b.encode(text)
        assert row["n_groups"] == len(groups)
        ends = ends_of([len(a.id_to_token(i)) for g in groups for i in g[0]]), ends_of([size_of(b, i) for g in groups for i in g[1]])
        links[doc_id] = [(i, j) for i, start, end in zip([i for g in groups for i in g[0]], *ends[0])
                         for j, begin, stop in zip([j for g in groups for j in g[1]], *ends[1]) if start < stop and begin < end]
        assert row["n_links"] == len(links[doc_id])
        counts.update(links[doc_id])
    best = {}
    for (_, right), n in counts.items():
        best[right] = max(best.get(right, 0), n)
    for doc_id, mine in links.items():
        assert (got[doc_id]["count_sum"], got[doc_id]["n_best"]) == (sum(counts[p] for p in mine), sum(counts[p] == best[p[1]] for p in mine))
    assert score_links(stage(align_tokens(table.limit(0), *files), "alignment-test")).count() == 0
