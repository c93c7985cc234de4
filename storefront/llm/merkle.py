"""A manifest of a dataset as a tree of hashes, and versions of it for changed documents.

Documents are leaves. The leaves of a source, by doc_id, form a tree in which each run of
three nodes has one parent, up to a single node. The roots of all sources, by source, form
the tree above in the same way. A parent is the SHA-256 of its children's hex digests.

The tree is persistent: a changed document does not change it, but makes a new version
that consists of new copies of the leaf's ancestors and shares all other nodes.

Trees are cut into aligned blocks of 3 ** 7 leaves, whose inner nodes never depend on
another block. A block is one group of bounded size, whatever a source's share of the
rows. Block roots are the leaves of the next round of blocks, so a few rounds reach the
root. Then the paths are followed down again: each block learns the steps from its root to
the top, and its versions copy their ancestors first inside the block and then along these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.session import materialize

FAN = 3
BLOCK = FAN**7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

NODE = "tree string, place long, size long, hash string"
STEPS = "array<struct<before: string, after: string>>"


def leaf_hash(*fields: Column) -> Column:
    """Hash of a record: each field as `-` if null, else its length in bytes, `:` and its text."""
    parts = [F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")) for f in fields]
    return F.sha2(F.concat(*[F.coalesce(part, F.lit("-")) for part in parts]), 256)


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add `place` (from 0, by `order`) and `size` of each row's tree.

    The rows are sorted over all tasks and written, so their places follow from the rows
    before them in their part and the parts before. A tree may span any number of parts.
    """
    spread = rows.orderBy(tree, *order).withColumn("_row", F.monotonically_increasing_id())
    spread = materialize(spread, "sorted-leaves").withColumn("_part", F.shiftright("_row", 33))
    parts = spread.groupBy(F.col(tree).alias("_tree"), F.col("_part").alias("_of")).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    whole = Window.partitionBy("_tree")
    before = whole.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumns(
        {"_before": F.coalesce(F.sum("_rows").over(before), F.lit(0)), "size": F.sum("_rows").over(whole)}
    )
    same = F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("_part") == F.col("_of"))
    placed = spread.join(parts, same).withColumn("place", F.col("_before") + F.col("_row") - F.col("_first"))
    return placed.select(*rows.columns, "place", "size")


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(hashes: list[str], size: int, block: int) -> list[list[str]]:
    """All levels of a block, from its leaves up to its root; `size` is that of the whole tree."""
    levels, width = [hashes], 1
    while size > 1 and width < block:
        below = levels[-1]
        levels.append([_hash("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
        size, width = -(-size // FAN), width * FAN
    return levels


def _steps(levels: list[list[str]], leaf: int) -> list[dict[str, str]]:
    """The siblings before and after each ancestor on the way from a leaf to the block's root."""
    steps = []
    for level in levels[:-1]:
        run = leaf - leaf % FAN
        steps.append({"before": "".join(level[run:leaf]), "after": "".join(level[leaf + 1 : run + FAN])})
        leaf //= FAN
    return steps


def _block_roots(nodes: DataFrame, block: int) -> DataFrame:
    """The next level of blocks: one node for each block."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        first = rows.slice(0, 1).to_pylist()[0]
        levels = _levels(rows["hash"].to_pylist(), first["size"], block)
        root = {"tree": first["tree"], "place": first["place"] // block, "size": -(-first["size"] // block)}
        return pa.Table.from_pylist([root | {"hash": levels[-1][0]}], schema=_arrow_nodes())

    return nodes.select("tree", "place", "size", "hash").groupBy("tree", _block(block)).applyInArrow(run, NODE)


def _arrow_nodes() -> pa.Schema:
    return pa.schema([("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("hash", pa.string())])


def _block(block: int) -> Column:
    return F.floor(F.col("place") / block).alias("block")


def _rounds(leaves: DataFrame, block: int) -> list[DataFrame]:
    """The leaves, the roots of their blocks, and so on up to one node for each tree."""
    rounds = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while True:
        rounds.append(materialize(_block_roots(rounds[-1], block), "tree-nodes"))
        largest = -(-largest // block)
        if largest <= 1:
            return rounds


def _paths(nodes: DataFrame, above: DataFrame, block: int) -> DataFrame:
    """Add to each node the steps from it to the top; `above` has those of the block roots."""
    schema = f"{NODE}, steps {STEPS}"

    def run(rows: pa.Table, top: pa.Table) -> pa.Table:
        rows, higher = rows.sort_by("place"), top["steps"].to_pylist()[0]
        levels = _levels(rows["hash"].to_pylist(), rows["size"][0].as_py(), block)
        steps = [_steps(levels, i) + higher for i in range(len(rows))]
        pairs = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return rows.select(["tree", "place", "size", "hash"]).append_column("steps", pa.array(steps, pairs))

    grouped = nodes.select("tree", "place", "size", "hash").groupBy("tree", _block(block))
    return grouped.cogroup(above.groupBy("tree", F.col("place").alias("block"))).applyInArrow(run, schema)


def _down(rounds: list[DataFrame], above: DataFrame, block: int) -> DataFrame:
    """Paths of the roots of the lowest blocks, given those of the trees' roots."""
    for nodes in reversed(rounds[1:-1]):
        above = _paths(nodes, above, block)
    return above


def _versions(leaves: DataFrame, above: DataFrame, block: int) -> DataFrame:
    """Per leaf its proof and, from the hash found, the copies of its ancestors."""
    texts = ("leaf", "found_leaf", "subroot", "proof_sha256")
    schema = T.StructType(
        [
            leaves.schema["doc_id"],
            *[T.StructField(name, T.StringType()) for name in texts],
            T.StructField("version", T.ArrayType(T.StringType())),
        ]
    )

    def run(rows: pa.Table, top: pa.Table) -> pa.Table:
        rows, higher = rows.sort_by("place"), top["steps"].to_pylist()[0]
        levels = _levels(rows["hash"].to_pylist(), rows["size"][0].as_py(), block)
        proofs, versions = [], []
        for i, node in enumerate(rows["found"].to_pylist()):
            steps = _steps(levels, i) + higher
            proofs.append(_hash("".join(s["before"] + s["after"] for s in steps)))
            copied = [node]
            for step in steps:
                copied.append(_hash(step["before"] + copied[-1] + step["after"]))
            versions.append(copied)
        subroot = pa.repeat(top["subroot"][0], len(rows))
        columns = [rows["doc_id"], rows["hash"], rows["found"], subroot, pa.array(proofs), pa.array(versions)]
        return pa.table(columns, names=schema.fieldNames())

    grouped = leaves.groupBy("tree", _block(block))
    return grouped.cogroup(above.groupBy("tree", F.col("place").alias("block"))).applyInArrow(run, schema)


def verify_documents(documents: DataFrame, found_text: str = "found_text", block: int = BLOCK) -> DataFrame:
    """Check each document, as found now, against the tree of the documents as recorded.

    `documents` has doc_id, source, lang, n_chars, text and, in `found_text`, the text as
    it is found. Returned per row: doc_id, leaf and found_leaf (hashes of both records),
    subroot (of its source), root, proof_sha256 (of all siblings on the way up), version
    (the found leaf and the new copies of its ancestors, up to the version's own root),
    folded_root (that root) and verified (whether it equals root).

    Nulls are values of their own, also as source or doc_id. Rows of equal doc_id are
    leaves of their own, ordered by their hashes. An empty table gives no rows. `block`, a
    power of three, bounds the leaves that one task holds at a time.
    """
    found = [found_text if name == "text" else name for name in FIELDS]
    hashed = documents.select(
        "doc_id",
        F.col("source").cast("string").alias("tree"),
        leaf_hash(*map(F.col, FIELDS)).alias("hash"),
        leaf_hash(*map(F.col, found)).alias("found"),
    )
    leaves = numbered(materialize(hashed, "leaves"), "tree", ["doc_id", "hash", "found"])
    rounds = _rounds(leaves, block)
    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "hash")
    sources = numbered(subroots, "tree", ["source"])
    top = _rounds(sources, block)
    start = top[-1].select("tree", "place", F.array().cast(STEPS).alias("steps"))
    steps = _paths(sources, _down(top, start, block), block).select("place", "steps")
    subroot_steps = steps.join(sources.select("place", F.col("source").alias("tree")), "place")
    blocks = _down(rounds, subroot_steps.select("tree", F.lit(0).cast("long").alias("place"), "steps"), block)
    owner = subroots.select("source", F.col("hash").alias("subroot"))
    blocks = blocks.join(owner, F.col("tree").eqNullSafe(F.col("source"))).select("tree", "place", "steps", "subroot")
    checked = _versions(leaves, blocks, block).withColumns(
        {"root": top[-1].select("hash").scalar(), "folded_root": F.element_at("version", -1)}
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
