"""A Merkle manifest of a table: one digest for all rows, and for each row a proof that it belongs to them.

Rows are leaves. Within a group every 16 consecutive nodes become the digest of
their digests until one is left, and the groups' roots go on in the same way.
Nodes are handled in aligned blocks of 256. A block keeps a whole level as one
string of fixed-width hex digests, so the next level is made of digests of
substrings, and the siblings of a node are the substrings on both sides of it.
The blocks' own digests are the leaves of the next round, until each group has a
single one.

The work is built-in SQL functions throughout. No group is ever sorted or held by
one task: positions come from a range partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.staging import staged
from changeflow.plans.bounded import bounded_broadcast

RUN = 16  # consecutive nodes that become one
BLOCK = RUN * RUN
WIDTH = 64  # hex digits of a digest
SIBLINGS = "array<struct<before: string, after: string>>"


def field_text(column: Column) -> Column:
    """``-`` for null, else the value's length in UTF-8 bytes, a colon and the value."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each written by :func:`field_text`, as lower-case hex."""
    return F.sha2(F.concat(*map(field_text, columns)).cast("binary"), 256)


def with_places(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within each group, and the group's size ``nodes``.

    The rows are range-partitioned, so a large group is spread over many tasks. A
    row's place is its place in its partition plus what earlier partitions hold of
    the group.
    """
    keys = [F.col(group).asc_nulls_first(), *(F.col(c).asc_nulls_first() for c in order)]
    numbered = F.monotonically_increasing_id()
    dealt = staged(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("number", numbered), "ordered")
    part = F.shiftright("number", 33).alias("part")
    counts = dealt.groupBy(group, part).agg(F.min("number").alias("first"), F.count("*").alias("here"))
    listed = F.sort_array(F.collect_list(F.struct("part", "first", "here")))
    before = F.aggregate(F.filter("parts", lambda p: p["part"] < F.col("at.part")), F.lit(0).cast("long"), lambda n, p: n + p["here"])
    # One entry per partition that the group reaches into, not per row.
    starts = (counts.groupBy(group).agg(listed.alias("parts"), F.sum("here").alias("nodes"))
              .select(group, "parts", "nodes", F.explode("parts").alias("at"))
              .select(F.col(group).alias("_group"), F.col("at.part").alias("_part"), "nodes", (before - F.col("at.first")).alias("shift")))
    same = F.col(group).eqNullSafe(F.col("_group")) & (part == F.col("_part"))
    return (dealt.join(bounded_broadcast(starts), same).withColumn("place", F.col("number") + F.col("shift"))
            .drop("_group", "_part", "number", "shift"))


def _next_level(level: str) -> Column:
    """The digests of each run of a level, again as one string."""
    size = RUN * WIDTH
    return F.expr(f"array_join(transform(sequence(0, (length({level}) - 1) div {size}), "
                  f"i -> sha2(substring({level}, i * {size} + 1, {size}), 256)), '')")


def _siblings(level: str, place: str) -> str:
    """SQL for the digests before and after the one at ``place`` within its run."""
    run = f"({place} div {RUN}) * {RUN * WIDTH}"
    after = f"({RUN - 1} - {place} % {RUN}) * {WIDTH}"
    return (f"named_struct('before', substring({level}, {run} + 1, ({place} % {RUN}) * {WIDTH}), "
            f"'after', substring({level}, ({place} + 1) * {WIDTH} + 1, {after}))")


def _blocks(nodes: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Aligned blocks of ``nodes(group, place, nodes, digest, *carried)`` with up to three levels and the ``top`` digest."""
    members = F.sort_array(F.collect_list(F.struct("place", "digest", *carried)))
    made = (nodes.groupBy("group", "nodes", F.expr(f"place div {BLOCK}").alias("block")).agg(members.alias("members"))
            .withColumn("level0", F.array_join("members.digest", "")))
    made = made.withColumn("level1", F.when(F.col("nodes") > 1, _next_level("level0")))
    made = made.withColumn("level2", F.when(F.col("nodes") > RUN, _next_level("level1")))
    return made.withColumn("top", F.coalesce("level2", "level1", "level0"))


def _risen(nodes: DataFrame, carried: Sequence[str]) -> tuple[list[tuple[DataFrame, Sequence[str]]], DataFrame]:
    """The blocks of each round from ``nodes`` up, each with what its nodes carry, and the last ``top`` of each group."""
    rounds = []
    while True:
        blocks = staged(_blocks(nodes, carried), "blocks")
        rounds.append((blocks, carried))
        if (blocks.agg(F.max("nodes")).first()[0] or 0) <= BLOCK:
            return rounds, blocks.select("group", "top")
        nodes = blocks.select("group", F.col("block").alias("place"), F.expr(f"(nodes + {BLOCK - 1}) div {BLOCK}").alias("nodes"),
                              F.col("top").alias("digest"), F.col("block").alias("below"))
        carried = ["below"]


def _proven(rounds: list[tuple[DataFrame, Sequence[str]]], roots: DataFrame) -> DataFrame:
    """``(group, digest, *carried, root, path)`` for each node of the first round, from ``roots(group, root, path)`` of the groups."""
    above = roots.withColumn("below", F.lit(0).cast("long"))
    place = f"cast(m.place % {BLOCK} as int)"
    none = f"cast(array() as {SIBLINGS})"
    own = (f"concat(CASE WHEN nodes > 1 THEN array({_siblings('level0', place)}) ELSE {none} END, "
           f"CASE WHEN nodes > {RUN} THEN array({_siblings('level1', f'({place} div {RUN})')}) ELSE {none} END)")
    for blocks, carried in reversed(rounds):
        known = above.select(F.col("group").alias("_group"), F.col("below").alias("_block"), "root", F.col("path").alias("above"))
        met = blocks.join(known, F.col("group").eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_block")))
        each = F.explode(F.expr(f"transform(members, m -> struct(m AS node, {own} AS own))"))
        above = (met.select("group", "root", "above", each.alias("e"))
                 .select("group", *(F.col(f"e.node.{c}").alias(c) for c in ["digest", *carried]), "root", F.concat("e.own", "above").alias("path")))
    return above


def folded(digest: str, path: str) -> Column:
    """The root that ``digest`` leads to over the siblings in ``path``."""
    return F.expr(f"aggregate({path}, {digest}, (d, s) -> sha2(concat(s.before, d, s.after), 256))")


def path_digest(path: str) -> Column:
    """SHA-256 of all siblings in ``path``, level by level and left to right."""
    return F.expr(f"sha2(array_join(transform({path}, s -> concat(s.before, s.after)), ''), 256)")


def manifest(rows: DataFrame, id_col: str, group_col: str, leaf: Column, presented: Column | None = None) -> DataFrame:
    """Return ``(id_col, leaf, presented, subroot, root, path)`` for each row.

    ``leaf`` is the digest of a row, by :func:`row_digest` for instance. Within
    its group (null is one too) rows are in the order of their ids, null first;
    groups are in the order of their UTF-8 bytes, null first. ``subroot`` is the
    group's digest, ``root`` that of the table. ``path`` leads from the leaf to
    the root: at each level the digests before and after it. ``presented`` is
    carried along: the digest of the row as somebody presents it, ``leaf`` if not
    given. The row is proven if :func:`folded` takes it to the root.

    Rows that repeat an id are leaves of their own, in the order of their digests.
    An empty table has no rows in the result.
    """
    # Staged first: a range partitioning reads its input twice, and only digests are needed from here on.
    leaves = staged(rows.select(F.col(group_col).cast("string").alias("group"), F.col(id_col).alias("id"), leaf.alias("digest"),
                                (leaf if presented is None else presented).alias("presented")), "leaves")
    rounds, subroots = _risen(with_places(leaves, "group", ["id", "digest", "presented"]), ["id", "presented"])
    named = subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), F.col("top").alias("digest"))
    group_rounds, top = _risen(with_places(named, "group", ["name"]), ["name"])
    groups = _proven(group_rounds, top.select("group", F.col("top").alias("root"), F.expr(f"cast(array() as {SIBLINGS})").alias("path")))
    found = _proven(rounds, groups.select(F.col("name").alias("group"), F.struct("root", F.col("digest").alias("subroot")).alias("root"), "path"))
    return found.select(F.col("id").alias(id_col), F.col("digest").alias("leaf"), "presented", "root.subroot", "root.root", "path")
