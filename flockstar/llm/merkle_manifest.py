"""A Merkle manifest of a dataset: one digest that vouches for every row.

Each row has a digest, its leaf.  The leaves of a source, by ascending doc_id,
are joined three at a time until one digest is left, the source's subroot; the
subroots, by source, are joined likewise into the root.  Whoever knows the
root can check one row with the digests beside its path, its proof.

The tree is cut into aligned subtrees of ``HEIGHT`` levels.  A subtree is one
row of the manifest and holds its digests in van Emde Boas order: the subtree is
split at half its height, the upper half is stored first and each lower part
after it, and every part is laid out the same way.  A path from a leaf to the
subtree's root then crosses few cache lines or disk pages whatever their size.
The roots of subtrees are the leaves of the subtrees above them, so Spark
builds a level of subtrees at a time, each of which is a small group.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from flockstar.llm.staging import stage

ARITY = 3
#: Levels of a stored subtree above its leaves, of which it has 6561 at most.
HEIGHT = 8
DIGEST = 32
#: Rows for each range in which leaves are numbered.
ROWS_PER_RANGE = 1_000_000
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = ArrayType(StructType().add("before", "string").add("after", "string"))


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: of each value's UTF-8 length, a colon and the value, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; a changed row does not lead to the manifest's root."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _size(levels: int) -> int:
    """Nodes of a full tree of so many levels."""
    return (ARITY ** levels - 1) // (ARITY - 1)


def addresses(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of a depth (0: the root) lie in the layout of a tree of ``levels`` levels."""
    if levels == 1:
        return np.zeros(len(index), np.int64)
    upper = levels // 2
    if depth < upper:
        return addresses(upper, depth, index)
    width = ARITY ** (depth - upper)
    return _size(upper) + index // width * _size(levels - upper) + addresses(levels - upper, depth - upper, index % width)


@functools.cache
def _layout(levels: int) -> list[np.ndarray]:
    """The addresses of all nodes, by depth."""
    return [addresses(levels, depth, np.arange(ARITY ** depth)) for depth in range(levels)]


def _height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    height = 0
    while ARITY ** height < leaves:
        height += 1
    return height


def build_subtree(leaves: list[str], height: int) -> tuple[bytes, str]:
    """All digests of a subtree in their layout (places without a node are zero), and its root."""
    layout = _layout(height + 1)
    out = np.zeros((_size(height + 1), DIGEST), np.uint8)
    row = leaves
    for depth in range(height, -1, -1):
        out[layout[depth][:len(row)]] = np.frombuffer(bytes.fromhex("".join(row)), np.uint8).reshape(-1, DIGEST)
        if depth:
            row = [hashlib.sha256("".join(row[k:k + ARITY]).encode()).hexdigest() for k in range(0, len(row), ARITY)]
    return out.tobytes(), row[0]


def subtree_proofs(digests: bytes, height: int, leaves: int, wanted: np.ndarray, above: list[dict]) -> pa.Array:
    """For each wanted leaf the digests before and after it in its run, level by level, then the steps ``above``."""
    layout, table = _layout(height + 1), np.frombuffer(digests, np.uint8).reshape(-1, DIGEST)
    before, after, steps = [], [], []
    count, at, width = leaves, wanted, 2 * DIGEST
    for depth in range(height, 0, -1):
        row = table[layout[depth][:count]].tobytes().hex()
        steps.append(len(before) + at)
        for k in range(count):
            run = k - k % ARITY
            before.append(row[width * run:width * k])
            after.append(row[width * (k + 1):width * (run + ARITY)])
        count, at = -(-count // ARITY), at // ARITY
    for step in above:
        steps.append(np.full(len(wanted), len(before)))
        before.append(step["before"])
        after.append(step["after"])
    index = pa.array(np.stack(steps, axis=1).ravel() if steps else np.zeros(0, np.int64))
    values = pa.StructArray.from_arrays([pa.array(side, pa.string()).take(index) for side in (before, after)], ["before", "after"])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(wanted) + 1) * len(steps), pa.int32()), values)


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their group (from 0) and its ``size``.

    The rows lie in ranges by group and order.  A range counts its rows of each
    group, and running sums of these counts give each range its first place, so
    a group that holds most rows is spread over many tasks.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    ranges = max(1, -(-rows.count() // ROWS_PER_RANGE))
    stored = stage(rows.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("number")), "merkle-ranges")
    same = Window.partitionBy(group)
    parts = stored.groupBy(group, "range").agg(F.count("*").alias("rows"), F.min("number").alias("first")).select(
        F.col(group).alias("part_group"), F.col("range").alias("part_range"), F.sum("rows").over(same).alias("size"),
        (F.sum("rows").over(same.orderBy("range")) - F.col("rows") - F.col("first")).alias("shift"))
    return stored.join(parts, F.col(group).eqNullSafe(F.col("part_group")) & (F.col("range") == F.col("part_range"))).select(
        *rows.columns, (F.col("number") + F.col("shift")).alias("place"), "size")


def _write_subtrees(nodes: DataFrame, path: str, height: int) -> DataFrame:
    """Write the subtrees over ``nodes`` (tree, place, size, digest), level by level; returns ``tree`` and its ``root``."""
    spark, width = nodes.sparkSession, ARITY ** height

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        size = group["size"][0].as_py()
        levels = min(height, _height(size))
        digests, root = build_subtree(group["digest"].to_pylist(), levels)
        return pa.table({"tree": group["tree"][:1].cast(pa.string()), "block": group["block"][:1], "size": group["size"][:1],
                         "height": pa.array([levels]), "leaves": pa.array([len(group)]), "digests": pa.array([digests]), "root": pa.array([root])})

    level = 0
    while True:
        nodes.select("tree", F.expr(f"place div {width}").alias("block"), "place", "size", "digest").groupBy("tree", "block").applyInArrow(
            build, "tree string, block long, size long, height long, leaves long, digests binary, root string").withColumn(
            "width", F.lit(width)).write.parquet(f"{path}/level={level}")
        stored = spark.read.parquet(f"{path}/level={level}")
        more = stored.where(F.col("size") > width)
        if more.isEmpty():
            return spark.read.parquet(path).where(F.col("size") <= width).select("tree", "root")
        nodes = more.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / width).alias("size"), F.col("root").alias("digest"))
        level += 1


def write_manifest(documents: DataFrame, path: str, columns: tuple[str, ...] = LEAF_COLUMNS, height: int = HEIGHT,
                   **carried: Column) -> None:
    """Write the manifest of ``documents`` to the new folder ``path``.

    A leaf covers the values of ``columns``; ``carried`` columns, for example
    digests of another copy of the rows, are stored beside it.  Rows without a
    source form a source of their own, which comes first; a NULL doc_id comes
    before all others; rows that share a doc_id are ordered by their digest, and
    repeated rows are leaves of their own.  Other columns are not looked at.
    """
    spark = documents.sparkSession
    digests = stage(documents.select(
        documents["doc_id"].cast("long").alias("doc_id"), documents["source"].cast("string").alias("tree"),
        leaf_digest(*[documents[c] for c in columns]).alias("digest"),
        *([F.struct(*[c.alias(n) for n, c in carried.items()]).alias("carried")] if carried else [])), "merkle-digests")
    _numbered(digests, "tree", ["doc_id", "digest"]).write.parquet(f"{path}/leaves")
    subroots = _write_subtrees(spark.read.parquet(f"{path}/leaves"), f"{path}/subtrees", height)
    sources = subroots.select(F.lit("sources").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    _numbered(sources, "tree", ["source"]).write.parquet(f"{path}/sources")
    _write_subtrees(spark.read.parquet(f"{path}/sources"), f"{path}/source-subtrees", height)


def _with_proofs(rows: DataFrame, subtrees: DataFrame, width: int) -> DataFrame:
    """``rows`` (tree, place and others) with their ``subroot`` and ``proof``; ``subtrees`` know the steps ``above`` them."""
    out = StructType.fromJson(rows.schema.jsonValue()).add("subroot", "string").add("proof", STEPS)

    def prove(members: pa.Table, subtree: pa.Table) -> pa.Table:
        tree = subtree.slice(0, 1).to_pylist()[0]
        at = members["place"].to_numpy() % width
        proofs = subtree_proofs(tree["digests"], tree["height"], tree["leaves"], at, tree["above"])
        return members.drop_columns(["block"]).append_column("subroot", pa.array([tree["subroot"]] * len(at), pa.string())).append_column(
            "proof", proofs)

    of_rows = rows.select("*", F.expr(f"place div {width}").alias("block")).groupBy("tree", "block")
    return of_rows.cogroup(subtrees.withColumnsRenamed({"tree": "of_tree", "block": "of_block"}).groupBy("of_tree", "of_block")).applyInArrow(prove, out)


def _descend(rows: DataFrame, path: str, outer: DataFrame | None = None) -> DataFrame:
    """``rows``, leaves of the trees in ``path``, with proofs, made from the highest level down.

    ``outer`` has the ``subroot`` and ``proof`` of the root of each ``tree``; without it, roots need no proof.
    """
    subtrees = rows.sparkSession.read.parquet(path)
    width, highest = subtrees.agg(F.coalesce(F.max("width"), F.lit(1)), F.coalesce(F.max("level"), F.lit(0))).first()
    whole = F.col("size") <= width
    if outer is None:
        tops = subtrees.where(whole).select("*", F.lit(None).cast("string").alias("subroot"), F.from_json(F.lit("[]"), STEPS).alias("above"))
    else:
        of_tree = outer.select(F.col("tree").alias("outer_tree"), "subroot", F.col("proof").alias("above"))
        tops = subtrees.where(whole).join(of_tree, F.col("tree").eqNullSafe(F.col("outer_tree"))).drop("outer_tree")
    known = tops.where(F.col("level") == highest)
    for level in range(highest - 1, -1, -1):
        parts = subtrees.where((F.col("level") == level) & ~whole)
        steps = _with_proofs(parts.select("tree", F.col("block").alias("place")), known, width).select(
            F.col("tree").alias("outer_tree"), "place", "subroot", F.col("proof").alias("above"))
        below = parts.join(steps, F.col("tree").eqNullSafe(F.col("outer_tree")) & (F.col("block") == F.col("place"))).drop("outer_tree", "place")
        known = tops.where(F.col("level") == level).unionByName(below)
    return _with_proofs(rows, known, width)


def manifest_root(spark: SparkSession, path: str) -> str | None:
    """The root of a manifest; None for an empty dataset."""
    top = spark.read.parquet(f"{path}/source-subtrees").where("size <= width").select("root").first()
    return top and top["root"]


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """Each row's ``doc_id``, ``source``, ``leaf``, carried columns, ``subroot`` and ``proof``.

    A proof lists for each level, from the leaf to the root, the joined digests
    ``before`` and ``after`` the row's own.  :func:`folded` applies it.
    """
    sources = spark.read.parquet(f"{path}/sources").withColumnRenamed("digest", "of_source")
    outer = _descend(sources.select("tree", "place", "source", "of_source"), f"{path}/source-subtrees").select(
        F.col("source").alias("tree"), F.col("of_source").alias("subroot"), "proof")
    leaves = spark.read.parquet(f"{path}/leaves").drop("size")
    carried = ["carried.*"] if "carried" in leaves.columns else []
    return _descend(leaves, f"{path}/subtrees", outer).select(
        "doc_id", F.col("tree").alias("source"), F.col("digest").alias("leaf"), *carried, "subroot", "proof")
