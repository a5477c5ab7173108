"""A Merkle tree over a table: digests that prove each row and the whole table unchanged.

Rows of one group form a tree, and the groups' roots form one more. Every 16 neighbours become the
digest of their digests, level by level, until one is left. All levels are plain tables: a node
finds its siblings by their computed indices in an equi-join, and the first of each run emits the
parent. No task holds more than a part of a level, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import written

FAN_OUT = 16
PATH = "array<struct<before:binary,after:binary>>"


def row_digest(*columns: Column) -> Column:
    """The lowercase hex SHA-256 of all values: ``-`` for null, else byte count, ``:`` and value."""
    texts = [column.cast("string") for column in columns]
    fields = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*fields), 256)


def _digest(*parts: Column) -> Column:
    """SHA-256 of digests joined as lowercase hex text; parts and result are binary."""
    return F.unhex(F.sha2(F.lower(F.hex(F.concat(*parts))), 256))


def _numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` among those of their tree, from 0, and the tree's ``size``.

    Rows are sorted in ranges. Only the number of rows of each tree in each range is summed up, so
    a tree may spread over all ranges.
    """
    part = ["tree", "part"]
    ranged = rows.withColumn("tree", F.col(tree)).repartitionByRange("tree", *order)
    ranged = written(ranged.withColumn("part", F.spark_partition_id()), "ranges")
    sizes = ranged.groupBy(*part).count()
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        *part,
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"),
        F.sum("count").over(Window.partitionBy("tree")).alias("size"),
    )
    place = F.row_number().over(Window.partitionBy(*part).orderBy(*order)) - 1
    return ranged.withColumn("place", place).join(sizes, part).withColumn("place", F.col("place") + F.col("start")).drop("part", "start")


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Sibling digests of all levels, and the top of each tree: (tree, depth, digest).

    ``nodes`` has tree, place, size, digest (binary) and row, what the lowest level carries along. A
    level has a row for each node of the trees that still have several: tree, place, row, before, after.
    """
    levels: list[DataFrame] = []
    tops = nodes.where("size = 1").select("tree", F.lit(0).alias("depth"), "digest", "row")
    nodes = nodes.where("size > 1")
    while not nodes.isEmpty():
        place, first = F.col("place"), F.col("place") - F.col("place") % FAN_OUT
        run = F.sequence(first, F.least(first + FAN_OUT, F.col("size")) - 1)
        sent = nodes.select(
            "tree", F.explode(F.array_except(run, F.array(place))).alias("place"), place.alias("sibling"), F.col("digest").alias("other")
        )
        found = nodes.join(sent, ["tree", "place"], "left").groupBy("tree", "place").agg(
            *[F.first(x).alias(x) for x in ("size", "digest", "row")],
            F.sort_array(F.collect_list(F.when(F.col("sibling").isNotNull(), F.struct("sibling", "other")))).alias("others"),
        )

        def joined(side: Column) -> Column:
            return F.aggregate(side, F.lit(b""), lambda total, x: F.concat(total, x["other"]))

        found = found.select(
            "tree",
            "place",
            "size",
            "digest",
            "row",
            joined(F.filter("others", lambda x: x["sibling"] < F.col("place"))).alias("before"),
            joined(F.filter("others", lambda x: x["sibling"] > F.col("place"))).alias("after"),
        )
        level = written(found, "level")
        levels.append(level.select("tree", "place", "row", "before", "after"))
        parents = level.where(place % FAN_OUT == 0).select(
            "tree",
            F.floor(place / FAN_OUT).alias("place"),
            F.ceil(F.col("size") / FAN_OUT).alias("size"),
            _digest(F.col("digest"), F.col("after")).alias("digest"),
            F.lit(None).cast(level.schema["row"].dataType).alias("row"),
        )
        parents = written(parents, "nodes")
        tops = tops.union(parents.where("size = 1").select("tree", F.lit(len(levels)).alias("depth"), "digest", "row"))
        nodes = parents.where("size > 1")
    return levels, tops


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Each leaf's siblings from its own level to the top: tree, row, path and further columns of ``tops``.

    ``tops`` has tree, depth, row, path and further columns. Paths go down level by level: a node
    hands its own to at most 16 children, so no node is needed by many rows.
    """
    kept = [F.col(x) for x in tops.columns if x not in ("depth", "path")]
    above = tops.where(F.col("depth") == len(levels)).select(*kept, F.lit(0).cast("long").alias("place"), "path")
    for depth in reversed(range(len(levels))):
        level = levels[depth].withColumn("parent", F.floor(F.col("place") / FAN_OUT))
        # Without the hint, tables of different sizes would be joined in different ways.
        below = above.drop("row").withColumnRenamed("place", "parent").hint("shuffle_hash")
        step = F.array(F.struct("before", "after"))
        reached = level.join(below, ["tree", "parent"]).withColumn("path", F.concat(step, "path"))
        tops_here = tops.where(F.col("depth") == depth).select(*kept, F.lit(0).cast("long").alias("place"), "path")
        above = reached.select(*tops_here.columns).union(tops_here)
    return above


def manifest(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Prove every row of a table: ``leaves`` with subroot, root and ``path``, its siblings up to the root.

    ``leaves`` has the column ``leaf`` (see ``row_digest``), the group of each row and its order in
    the group; further columns are kept, but for those named like the new ones. Groups are ordered by their name, null first. Rows of equal
    order are taken by their digest, so a table gives the same root whatever order its rows come in.
    Repeated rows are leaves of their own. A lone row is its group's subroot, and a lone group's
    subroot is the root. An empty table gives an empty result.
    """
    named = leaves.select(
        F.struct(*[x for x in leaves.columns if x not in ("subroot", "root", "path")]).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("name"),
        F.col(order).alias("rank"),
        F.unhex("leaf").alias("digest"),
    )
    levels, tops = _levels(written(_numbered(named, "name", ["rank", "digest"]), "leaves"))
    groups = tops.select(F.lit("").alias("all"), F.col("tree").alias("name"), "digest", F.struct("tree", "depth", "digest", "row").alias("row"))
    upper, root = _levels(written(_numbered(groups, "all", ["name"]), "subroots"))
    starts = root.select("tree", "depth", "row", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    subroots = _paths(upper, starts).select("row.tree", "row.depth", "row.row", F.col("row.digest").alias("subroot"), "root", "path")
    return _paths(levels, written(subroots, "subroots")).select(
        "row.*", *[F.lower(F.hex(x)).alias(x) for x in ("subroot", "root")], "path"
    )


def siblings(path: Column) -> Column:
    """The lowercase hex digests of a path in one text, level by level, left to right."""
    return F.lower(F.hex(F.aggregate(path, F.lit(b""), lambda total, x: F.concat(total, x["before"], x["after"]))))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings; it differs from the true one if the leaf does."""
    return F.lower(F.hex(F.aggregate(path, F.unhex(leaf), lambda digest, x: _digest(x["before"], digest, x["after"]))))
