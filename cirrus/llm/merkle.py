"""A Merkle manifest of a document table, and checks of copies against it.

Every document is a leaf of its source's tree, in the order of ids, and the roots of the
sources are the leaves of one more tree. A parent hashes up to ``ARITY`` neighbours.

Trees are built in aligned blocks, whose levels are each held as one string of hexadecimal
digests. A level's parents are the hashes of its fixed-width substrings, and what stands
beside a node in such a substring are its siblings. The roots of blocks are the leaves of
the next, much smaller pass, so no task ever holds more than one block of a tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm.common import durable
from cirrus.operators.ordered import number_rows

ARITY = 3
#: Levels that a full block covers.
BLOCK_LEVELS = 5
BLOCK = ARITY**BLOCK_LEVELS
#: Characters of a digest.
WIDTH = 64
#: Columns that a leaf commits to, in this order.
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
PATH = "array<struct<left:string,right:string>>"


def record_digest(*values: Column) -> Column:
    """Digest of a row's values: each as ``-`` if null, else its number of bytes, a colon and itself."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _parents(level: Column) -> Column:
    """The level above: one digest for each run of up to ``ARITY`` digests."""
    run = ARITY * WIDTH
    last = F.floor((F.length(level) - 1) / run).cast("int")
    hashed = F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(F.substr(level, i * run + 1, F.lit(run)), 256))
    return F.array_join(hashed, "")


def _levels(nodes: Column, block: Column) -> Column:
    """All levels of a block from its nodes up to its root, as strings.

    The only block of a small tree ends as soon as one node is left. A full block needs all
    its levels for that, and any later block belongs to a larger tree.
    """
    least = sum((F.size(nodes) > ARITY**h).cast("int") for h in range(BLOCK_LEVELS))
    height = F.when(block > 0, BLOCK_LEVELS).otherwise(least)
    return F.aggregate(
        F.slice(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.lit(1), height),
        F.array(F.array_join(nodes, "")).cast("array<string>"),
        lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))).cast("array<string>"),
    )


def _siblings(levels: Column, place: Column) -> Column:
    """What stands left and right of a node and of its ancestors in their runs, level by level."""
    spans = F.array(*[F.lit(ARITY**h) for h in range(BLOCK_LEVELS)])

    def flanks(level: Column, height: Column) -> Column:
        at = F.floor(place / F.get(spans, height)).cast("int")
        own = (at % ARITY) * WIDTH
        start = at * WIDTH - own
        return F.struct(
            F.substr(level, start + 1, own).alias("left"),
            F.substr(level, start + own + WIDTH + 1, ARITY * WIDTH - own - WIDTH).alias("right"),
        )

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), flanks)


def _build(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of all trees, pass by pass, and the root of each as ``(tree, root)``.

    ``nodes`` holds ``(tree, pos, node)``, places counted from 0, and columns to keep.
    """
    passes, most = [], nodes.agg(F.max("pos")).first()[0] or 0
    while True:
        items = F.array_sort(F.collect_list(F.struct("pos", *[c for c in nodes.columns if c not in ("tree", "pos")])))
        blocks = nodes.groupBy("tree", F.floor(F.col("pos") / BLOCK).alias("block")).agg(items.alias("items"))
        blocks = blocks.withColumn("levels", _levels(F.transform("items", lambda x: x["node"]), F.col("block")))
        passes.append(blocks)
        nodes = blocks.select("tree", F.col("block").alias("pos"), F.element_at("levels", -1).alias("node"))
        if most < BLOCK:
            return passes, nodes.select("tree", F.col("node").alias("root"))
        most //= BLOCK


def _descend(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf with its path of siblings, from ``above``: ``(tree, path)`` and columns to hand down."""
    handed = [c for c in above.columns if c not in ("tree", "path")]
    above = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(passes):
        held = blocks.join(above, ["tree", "block"])
        items = F.transform("items", lambda x, i: F.struct(x.alias("item"), F.concat(_siblings(F.col("levels"), i), "path").alias("path")))
        above = held.select("tree", *handed, F.inline(items)).select("tree", *handed, "path", "item.*").withColumnRenamed("pos", "block")
    return above.drop("block", "tree")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path of siblings lead to."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def manifest(documents: DataFrame, **kept: Column) -> DataFrame:
    """``(doc_id, leaf, subroot, root, path)`` for every document, and the columns ``kept``.

    ``subroot`` is the root of the document's source, and ``path`` the siblings that lead from
    the leaf to ``root``. Documents without a source form the first tree. A null id comes first
    in its source. Rows that share an id are ordered by their digests, and each is a leaf of
    its own. An empty table gives no row.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = documents.select(
        tree.alias("tree"), "doc_id", record_digest(*[F.col(c) for c in FIELDS]).alias("node"), *[v.alias(k) for k, v in kept.items()]
    )
    placed = durable(number_rows(durable(leaves), ["tree"], ["doc_id", "node"]).withColumn("pos", F.col("pos") - 1))
    sources, subroots = _build(placed)
    numbered = durable(number_rows(subroots, [], ["tree"]))
    whole, root = _build(numbered.select(F.lit("").alias("tree"), (F.col("pos") - 1).alias("pos"), F.col("root").alias("node"), F.col("tree").alias("source")))
    top = _descend(whole, root.withColumn("path", F.array().cast(PATH)))
    found = _descend(sources, top.withColumnsRenamed({"source": "tree", "node": "subroot"}))
    return found.select("doc_id", F.col("node").alias("leaf"), "subroot", "root", "path", *kept)


def check_copies(documents: DataFrame, received: str) -> DataFrame:
    """Whether the text that a copy holds of each document, in the column ``received``, is the one in the manifest.

    Returns ``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)``. The proof
    is the digest of all siblings on the way to the root. Folding them around the received
    document leads to the same root only if it is unchanged.
    """
    fields = [F.col(received if c == "text" else c) for c in FIELDS]
    found = manifest(documents, claimed=record_digest(*fields))
    proof = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    folded = found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), fold(F.col("claimed"), F.col("path")).alias("folded_root")
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
