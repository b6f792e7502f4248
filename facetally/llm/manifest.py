"""A Merkle manifest of a dataset: one root digest, and a short proof for every row.

Rows are leaves. The leaves of each tree (one for each value of a column) stand in order of
their id; every two consecutive nodes are hashed together, a last node without a neighbour
alone, until one is left. These subroots are in turn the leaves of a tree over the dataset.

A tree is cut into aligned blocks of 2 ** ``BLOCK_LEVELS`` leaves. The roots of one tier's blocks
are the leaves of the next tier, until one block holds them all, so no task ever sees a whole
tree. Within a block the nodes lie in van Emde Boas order: the upper half of the levels comes
first, then the subtrees below it one after the other, each laid out in the same way. A node's
neighbours are thus close by at any size of memory page, and its place follows from arithmetic.

Digests are SHA-256 over the hexadecimal digests of a node's children. Rows that share an id are
ordered by their digest. Null values differ from all others. An empty table gives no rows.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetally.llm.batches import map_rows
from facetally.session import materialize

BLOCK_LEVELS = 10
DIGEST = 32
# A step of a proof: where the neighbour stands, and its digest.
ALONE, LEFT, RIGHT = b"-", b"<", b">"


def hashed(*digests: bytes) -> bytes:
    return hashlib.sha256("".join(digest.hex() for digest in digests).encode()).digest()


@functools.lru_cache
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """The place of every node of a full tree, by level from the leaves up.

    The levels are cut in half: the upper part's nodes come first, then each lower subtree's.
    """
    if levels == 1:
        return (np.zeros(1, np.int64),)
    lower = levels // 2
    above, below = addresses(levels - lower), addresses(lower)
    first, size = 2 ** (levels - lower) - 1, 2**lower - 1
    subtrees = first + size * np.arange(2 ** (levels - lower))[:, None]
    return (*[(subtrees + places).ravel() for places in below], *above)


def build_block(leaves: list[bytes], steps: int) -> bytes:
    """The nodes of a block whose leaves are hashed together ``steps`` times."""
    places = addresses(steps + 1)
    nodes = bytearray(DIGEST * (2 ** (steps + 1) - 1))
    row = leaves
    for level in range(steps + 1):
        if level:
            row = [hashed(*row[i : i + 2]) for i in range(0, len(row), 2)]
        for place, digest in zip(places[level].tolist(), row, strict=False):
            nodes[DIGEST * place : DIGEST * (place + 1)] = digest
    return bytes(nodes)


def node(nodes: bytes, steps: int, level: int, number: int) -> bytes:
    place = DIGEST * int(addresses(steps + 1)[level][number])
    return nodes[place : place + DIGEST]


def siblings(nodes: bytes, steps: int, size: int, leaf: int) -> bytes:
    """The proof of a block's leaf: a step for each level, without the root."""
    proof = []
    for level in range(steps):
        at, last = leaf >> level, (size - 1) >> level
        if at ^ 1 > last:
            proof.append(ALONE)
        else:
            proof.append((LEFT if at & 1 else RIGHT) + node(nodes, steps, level, at ^ 1))
    return b"".join(proof)


def proof_steps(proof: bytes) -> Iterator[tuple[bytes, bytes]]:
    at = 0
    while at < len(proof):
        side = proof[at : at + 1]
        end = at + 1 + (0 if side == ALONE else DIGEST)
        yield side, proof[at + 1 : end]
        at = end


def fold(leaf: bytes, proof: bytes) -> bytes:
    """The root that follows from a leaf and its proof."""
    for side, other in proof_steps(proof):
        leaf = hashed(leaf) if side == ALONE else hashed(other, leaf) if side == LEFT else hashed(leaf, other)
    return leaf


def row_digest(columns: list[Column | str]) -> Column:
    """SHA-256 of a row: each value with its length in bytes, or a dash if null."""
    fields = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*fields), 256))


def numbered(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree by ``id``, and add the tree's ``size``.

    Leaves are sorted into ranges, so a large tree spreads over many tasks. A leaf's number is
    its place in its range after the leaves of earlier ranges.
    """
    ranges = leaves.repartitionByRange("tree", "id", "digest").sortWithinPartitions("tree", "id", "digest")
    placed = materialize(ranges.withColumn("at", F.monotonically_increasing_id()), "manifest-leaves")
    part = F.shiftright("at", 33)
    parts = placed.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("count"))
    tree = Window.partitionBy("tree")
    before = F.sum("count").over(tree.orderBy("part")) - F.col("count")
    parts = parts.select(
        F.col("tree").alias("_tree"), "part", (before - F.col("first")).alias("shift"), F.sum("count").over(tree).alias("size")
    )
    together = placed.join(parts, (F.col("tree") == F.col("_tree")) & (part == F.col("part")))
    return together.withColumn("number", F.col("at") + F.col("shift")).drop("_tree", "part", "shift", "at")


def store_blocks(leaves: DataFrame) -> DataFrame:
    """Gather numbered leaves by block and store each block's nodes.

    ``rows`` keeps the leaves' ids, and whatever else is in ``kept``, in order.
    """
    block = F.shiftright("number", BLOCK_LEVELS).alias("block")
    rows = F.sort_array(F.collect_list(F.struct("number", "digest", "id", "kept"))).alias("rows")
    # A tree of n leaves has as many levels above them as n - 1 has binary digits.
    digits = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    gathered = leaves.groupBy("tree", "size", block).agg(rows)
    gathered = gathered.withColumn("steps", F.least(digits, F.lit(BLOCK_LEVELS)).cast("long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves, steps = batch.column("rows"), batch.column("steps").to_pylist()
            edges, digests = leaves.offsets.to_pylist(), leaves.values.field("digest").to_pylist()
            nodes = [build_block(digests[a:b], s) for a, b, s in zip(edges, edges[1:], steps, strict=False)]
            roots = [node(n, s, s, 0) for n, s in zip(nodes, steps, strict=True)]
            arrays = [*batch.columns, pa.array(nodes, pa.binary()), pa.array(roots, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names, "nodes", "root"])

    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in gathered.schema)
    return materialize(gathered.mapInArrow(run, f"{columns}, nodes binary, root binary"), "manifest-blocks")


def with_proofs(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Every leaf of the blocks with its proof up to the tree's root.

    ``above`` holds the proof of each block's root, by ``tree`` and ``block``.
    """
    above = above.select(F.col("tree").alias("_tree"), F.col("number").alias("_block"), F.col("proof").alias("above"))
    joined = blocks.join(above, (F.col("tree") == F.col("_tree")) & (F.col("block") == F.col("_block")), "left")
    joined = joined.select("tree", "rows", "steps", "nodes", F.coalesce("above", F.lit(b"")).alias("above"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree, rows, steps, nodes, above = batch.columns
            edges = rows.offsets.to_pylist()
            for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                block, levels, rest = nodes[i].as_py(), steps[i].as_py(), above[i].as_py()
                proofs = [siblings(block, levels, b - a, leaf) + rest for leaf in range(b - a)]
                leaves = rows.values.slice(a, b - a).flatten()
                arrays = [pa.array([tree[i].as_py()] * (b - a), pa.string()), *leaves, pa.array(proofs, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["tree", "number", "digest", "id", "kept", "proof"])

    fields = blocks.schema["rows"].dataType.elementType.fields
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in fields)
    return joined.mapInArrow(run, f"tree string, {columns}, proof binary")


def prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each leaf with its proof up to its tree's root, and the root of each tree.

    ``leaves`` has ``tree``, ``id``, ``digest`` and ``kept``, a column that is handed through.
    """
    tiers = [store_blocks(numbered(leaves))]
    while tiers[-1].where(F.col("size") > 2**BLOCK_LEVELS).head(1):
        below = tiers[-1].where(F.col("size") > 2**BLOCK_LEVELS)
        size = F.shiftright(F.col("size") - 1, BLOCK_LEVELS) + 1
        roots = below.select("tree", size.alias("size"), F.col("block").alias("number"), F.col("root").alias("digest"))
        tiers.append(store_blocks(roots.withColumns({"id": F.col("number"), "kept": F.lit(None).cast("binary")})))
    roots = None
    for tier in tiers:
        tops = tier.where(F.col("size") <= 2**BLOCK_LEVELS).select("tree", "root")
        roots = tops if roots is None else roots.union(tops)
    proofs = tiers[-1].select("tree", F.col("block").alias("number"), F.lit(b"").alias("proof"))
    for tier in reversed(tiers):
        proofs = with_proofs(tier, proofs)
    return proofs, materialize(roots, "manifest-roots")


def manifest(
    rows: DataFrame, columns: list[str | Column], tree: str, id_column: str, presented: Column | None = None
) -> DataFrame:
    """The digest, subroot, root and proof of every row, and the digest to check (``presented``).

    ``columns`` are hashed into the leaf; ``tree`` names the column with a tree for each value,
    null first. ``presented`` is the digest (:func:`row_digest`) of the row as someone hands it
    in, if that is to be checked: where it is null, or not given, the row itself is checked.
    """
    # A null value's tree sorts before all others, an empty text's too.
    key = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    kept = presented if presented is not None else F.lit(None)
    leaves = rows.select(
        key.alias("tree"), F.col(id_column).cast("long").alias("id"), row_digest(columns).alias("digest"),
        kept.cast("binary").alias("kept"),
    )
    proofs, subroots = prove(leaves)
    tops = subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("digest"), F.lit(None).cast("binary").alias("kept")
    )
    upper, top = prove(tops)
    root = top.head()
    upper = upper.select(F.col("id").alias("_tree"), F.col("digest").alias("subroot"), F.col("proof").alias("above"))
    return proofs.join(upper, F.col("tree") == F.col("_tree")).select(
        "id", "digest", "subroot", F.lit(root["root"] if root else b"").alias("root"),
        F.concat("proof", "above").alias("proof"), F.coalesce("kept", "digest").alias("presented"),
    )


def check_proofs(proven: DataFrame) -> DataFrame:
    """Recompute the root from every presented digest and its proof (``folded_root``).

    Digests are returned as hexadecimal text; ``proof_sha256`` is that of the proof's digests.
    """

    def make():
        def work(ids: pa.Array, digests: pa.Array, subroots: pa.Array, roots: pa.Array, proofs: pa.Array, shown: pa.Array):
            steps = proofs.to_pylist()
            folded = [fold(leaf, proof) for leaf, proof in zip(shown.to_pylist(), steps, strict=True)]
            others = [hashed(*[other for _, other in proof_steps(proof)]) for proof in steps]
            digests = (digests.to_pylist(), subroots.to_pylist(), roots.to_pylist(), others, folded)
            return [ids, *[[d.hex() for d in column] for column in digests]]

        return work

    names = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    columns = ["id", "digest", "subroot", "root", "proof", "presented"]
    found = map_rows(proven, columns, {"id": "long"} | dict.fromkeys(names, "string"), make)
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
