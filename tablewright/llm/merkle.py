"""A Merkle manifest of a table: one root digest for all rows, and a short proof for each.

Every row's digest is a leaf of its group's tree, and the roots of the groups are the leaves of
one more tree.  A level of all trees is built by joining each node with its siblings, whose places
follow from its own, so no task ever holds a tree and a group of any size spreads over all tasks.
Whoever holds the root can check a single row with the digests beside its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranks import rank_within
from .storage import release, stored


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined texts, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; NULL as ``-``."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add what stands ``before`` and ``after`` each node (tree, place, digest) in its run of siblings."""
    slot = F.col("place") % fanout
    found = nodes
    for offset in range(1, fanout):
        # The node that is ``offset`` slots further on, in a circle, joins at this node's place.
        back = F.col("place").bitwiseXOR(F.lit(1)) if fanout == 2 else F.col("place") - slot + (slot + fanout - offset) % fanout
        other = nodes.select("tree", back.alias("place"), F.struct(slot.alias("slot"), "digest").alias(f"sibling{offset}"))
        found = found.join(other, ["tree", "place"], "left")
    names = [f"sibling{offset}" for offset in range(1, fanout)]
    siblings = F.array_sort(F.array_compact(F.array(*names)))

    def side(keep) -> Column:
        return F.array_join(F.transform(F.filter(siblings, keep), lambda s: s["digest"]), "")

    return found.withColumns({"before": side(lambda s: s["slot"] < slot), "after": side(lambda s: s["slot"] > slot)}).drop(*names)


def _climb(nodes: DataFrame, largest: int, fanout: int) -> list[DataFrame]:
    """All levels over the leaves ``nodes`` (tree, place, size, digest), each a stored table.

    ``size`` counts the nodes of a tree on the level; a node alone there is the tree's root.
    ``largest`` is the size of the largest tree.  Further columns stay with the leaves.
    """
    levels = [stored(_with_siblings(nodes, fanout), "merkle")]
    while largest > 1:
        parents = (levels[-1].where((F.col("size") > 1) & (F.col("place") % fanout == 0))
                   .select("tree", F.expr(f"place div {fanout}").alias("place"), F.expr(f"(size + {fanout - 1}) div {fanout}").alias("size"),
                           digest(F.col("before"), F.col("digest"), F.col("after")).alias("digest")))
        levels.append(stored(_with_siblings(parents, fanout), "merkle"))
        largest = -(-largest // fanout)
    return levels


def _descend(levels: list[DataFrame], fanout: int) -> DataFrame:
    """The leaves with their tree's ``root`` and ``path``: the siblings on every level, lowest first."""
    step = F.array(F.struct("before", "after"))
    below = None
    for level in reversed(levels):
        if below is None:
            below = level.withColumns({"path": F.slice(step, 1, 0), "root": F.col("digest")})
            continue
        above = below.select("tree", F.col("place").alias("parent"), F.col("path").alias("rest"), "root")
        below = (level.withColumn("parent", F.when(F.col("size") > 1, F.expr(f"place div {fanout}")))
                 .join(above, ["tree", "parent"], "left")
                 .withColumns({"path": F.when(F.col("size") > 1, F.concat(step, "rest")).otherwise(F.slice(step, 1, 0)),
                               "root": F.coalesce("root", "digest")})
                 .drop("parent", "rest"))
    return below.drop("before", "after", "place", "size")


def prove(rows: DataFrame, group: str, key: str, fanout: int = 2) -> tuple[DataFrame, list[DataFrame]]:
    """``rows`` (``group``, ``key``, digest, ...) with ``subroot``, ``root`` and ``path``, and the tables behind them.

    In each group, NULL being one, the digests follow ``key``, NULL first; rows that tie follow
    their digests.  Runs of ``fanout`` digests merge into their joint digest, a shorter last run too,
    until one is left, the subroot.  Subroots merge likewise, by the bytes of their group, NULL
    first.  ``path`` holds, for each level up to the root, the digests before and after the row's own.
    The tables can go to ``release`` once the result is used.
    """
    # NULL becomes the first of all texts.
    leaves = rows.withColumns({"tree": F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")), "known": F.col(key).isNotNull()})
    placed = rank_within(leaves, ["tree"], ["known", key, "digest"], "place").drop("known")
    sizes = stored(placed.groupBy("tree").agg(F.count(F.lit(1)).alias("size")), "trees")
    largest, trees = sizes.agg(F.max("size"), F.count(F.lit(1))).first()
    levels = _climb(placed.join(sizes, "tree"), largest or 0, fanout)

    tops = levels[0].where("size = 1").select("tree", "digest")
    for level in levels[1:]:
        tops = tops.unionByName(level.where("size = 1").select("tree", "digest"))
    crown = rank_within(tops.withColumnRenamed("tree", "name"), [], ["name"], "place")
    upper = _climb(crown.withColumns({"tree": F.lit(""), "size": F.lit(trees)}), trees, fanout)
    groups = _descend(upper, fanout).select(F.col("name").alias("tree"), F.col("path").alias("rest"), F.col("root").alias("whole"))
    proved = (_descend(levels, fanout).join(groups, "tree")
              .withColumns({"path": F.concat("path", "rest"), "subroot": F.col("root"), "root": F.col("whole")})
              .drop("tree", "rest", "whole"))
    return proved, [sizes, *levels, *upper]


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path."""
    return F.aggregate(path, leaf, lambda below, step: digest(step["before"], below, step["after"]))


def path_digest(path: Column) -> Column:
    """One digest of all siblings on a path, level by level; of an empty text if there are none."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def audit(docs: DataFrame, received: dict[str, Column], fanout: int = 2) -> DataFrame:
    """Check a received copy of ``docs`` (doc_id, source, lang, n_chars, text) against their manifest.

    ``received`` gives the columns that may differ in the copy, as expressions over ``docs``.
    Returns one row for each of ``docs``: doc_id, leaf, subroot, root, proof_sha256 (the siblings
    on its path), folded_root (what the received row leads to) and verified.  Trees are built for
    each lang.  Any column may be NULL, repeated rows are leaves of their own, further columns are
    ignored, and an empty table gives no rows.
    """
    rows = docs.select("doc_id", "lang", row_digest(*[F.col(c) for c in DOCUMENT_FIELDS]).alias("digest"),
                       row_digest(*[received.get(c, F.col(c)) for c in DOCUMENT_FIELDS]).alias("received"))
    proved, tables = prove(rows, "lang", "doc_id", fanout)
    checked = stored(proved.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
        folded(F.col("received"), F.col("path")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root")), "audit")
    release(*tables)
    return checked
