"""A manifest of a dataset as a Merkle tree: one root hash vouches for every document.

Each document is a leaf.  The leaves of a source, in order of document id, are
hashed in runs of three, the results again, and so on until one hash is left;
the sources' hashes are combined in the same way into the root.  A document is
proved by the hashes beside its path: whoever knows the root can fold a copy of
the document with them and sees whether the root comes out.

Positions are found by a sort over all sources, and the hashing runs in windows
over blocks of a fixed number of neighbours, so a source of any size is spread
over many tasks.  Each round of windows shrinks a tree by that number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.session import stored

#: Neighbours hashed together.
RUN = 3
#: Levels that one round of windows climbs; a block holds RUN ** LEVELS neighbours.
LEVELS = 7


def sha256(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field(value: Column) -> Column:
    """The value with its length in bytes before it, so that no two rows look alike when joined; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(text: Column | None = None) -> Column:
    """The hash of a document's row, or of the row with another ``text``."""
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    return sha256(*map(field, [*columns, F.col("text") if text is None else text]))


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``at`` (from 0) in their ``tree`` by ``order``, and the tree's ``size``."""
    one_sort = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                      .withColumn("row", F.monotonically_increasing_id()), "sorted_leaves")
    one_sort = one_sort.withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row for each tree and task of the sort.
    parts = one_sort.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"))
    return one_sort.join(parts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")) \
        .drop("row", "part", "shift")


def climbed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, at, size, hash) with the ``path`` of hashes beside them up to the ``top`` of their block.

    On level k, a node's hash stands on the row of its first leaf, and its
    neighbours' hashes RUN ** k rows before and after it.  Levels on which a
    tree has only one node left add nothing.
    """
    block = Window.partitionBy("tree", "block").orderBy("at")
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = nodes.withColumn("block", F.expr(f"at div {RUN ** LEVELS}")).withColumn("top", F.col("hash"))
    nothing = F.lit("")
    for level in range(LEVELS):
        step = RUN ** level
        slot = F.expr(f"(at div {step}) % {RUN}")
        own, several = F.col("at") % step == 0, F.col("size") > step
        earlier = [F.when(slot >= k, F.coalesce(F.lag("top", k * step).over(block), nothing)).otherwise(nothing)
                   for k in range(RUN - 1, 0, -1)]
        later = [F.when(slot < RUN - k, F.coalesce(F.lead("top", k * step).over(block), nothing)).otherwise(nothing)
                 for k in range(1, RUN)]
        nodes = nodes.select("*", F.concat(*earlier).alias("left"), F.concat(*later).alias("right")).select(
            *[c for c in nodes.columns if c != "top"],
            F.when(own & several, F.struct("left", "right")).alias(f"beside_{level}"),
            F.when(several, F.when(own & (slot == 0), sha256(F.col("top"), F.col("right")))).otherwise(F.col("top")).alias("top"))
    # A leaf's ancestor is the last node that started at or before it.
    beside = [F.last(f"beside_{k}", ignorenulls=True).over(so_far) for k in range(LEVELS)]
    return nodes.withColumn("path", F.filter(F.array(*beside), lambda p: p.isNotNull())) \
        .drop(*[f"beside_{k}" for k in range(LEVELS)])


def rounds(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Every round of a climb, lowest first, and (tree, hash) of the trees' tops."""
    done = []
    while True:
        done.append(climbed(nodes))
        nodes = stored(done[-1].where(F.col("at") % RUN ** LEVELS == 0).select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("size") / RUN ** LEVELS).alias("size"),
            F.col("top").alias("hash")), "block_tops")
        if nodes.where("size > 1").isEmpty():
            return done, nodes.select("tree", "hash")


def joined_paths(done: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest round's nodes with whole paths; ``above`` has each tree's path from its top (tree, upper, ...)."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for nodes in reversed(done):
        rows = nodes.join(above, ["tree", "block"]).withColumn("path", F.concat("path", "upper")).drop("upper", "block", "top")
        above = rows.drop("size", "hash").withColumnsRenamed({"at": "block", "path": "upper"})
    return rows


def manifest(docs: DataFrame, carried: dict[str, Column] | None = None) -> DataFrame:
    """Each row's place in the tree: doc_id, leaf, subroot (its source's hash), root and path, then ``carried`` columns.

    ``path`` lists, from the leaf to the root, what stands to the left and to
    the right of the node.  Null fields count as null, not as empty.  A null
    source is a source of its own, before all others; null ids come first.
    Rows that repeat an id are leaves like any others, ordered by their hash.
    ``carried`` are expressions over ``docs`` to return beside the proof.
    """
    carried = carried or {}
    # The source in a struct, so that null is a key like any other.
    leaves = stored(docs.select(F.struct("source").alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
                                leaf_hash().alias("hash"), *[c.alias(f"carried_{name}") for name, c in carried.items()]),
                    "leaf_hashes")  # so that the sort, which reads its input twice, leaves the texts alone
    of_leaves, subroots = rounds(placed(leaves, ["doc_id", "hash"]))
    of_sources, root = rounds(placed(subroots.select(
        F.struct(F.lit("all").alias("source")).alias("tree"), F.col("tree").alias("member"), "hash"), ["member"]))
    sources = joined_paths(of_sources, root.select("tree", F.array().cast(
        "array<struct<left: string, right: string>>").alias("upper"), F.col("hash").alias("root")))
    sources = stored(sources.select(F.col("member").alias("tree"), F.col("path").alias("upper"),
                                    F.col("hash").alias("subroot"), "root"), "source_proofs")
    return joined_paths(of_leaves, sources).select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", "root", "path",
        *[F.col(f"carried_{name}").alias(name) for name in carried])


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's hash leads to with the given path."""
    return F.aggregate(path, leaf, lambda node, beside: sha256(beside["left"], node, beside["right"]))


def proof_hash(path: Column) -> Column:
    """One hash of all that a proof lists."""
    return sha256(F.array_join(F.transform(path, lambda p: F.concat(p["left"], p["right"])), ""))


def verified(docs: DataFrame, received: Column) -> DataFrame:
    """Whether each document, with the text as ``received``, still leads to the root that ``docs`` have.

    Columns: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.
    """
    return manifest(docs, {"received": leaf_hash(received)}).select(
        "doc_id", "leaf", "subroot", "root", proof_hash(F.col("path")).alias("proof_sha256"),
        folded(F.col("received"), F.col("path")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
