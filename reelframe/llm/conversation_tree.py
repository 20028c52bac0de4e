"""Conversations as a tree of shared openings, with totals of every subtree.

A node stands for one sequence of first turns, so conversations that begin alike share
nodes until they part.  Totals over subtrees come from contracting the whole tree in
rounds of joins: each round rakes all leaves into their parents and splices nodes with a
single child out of their chains.  Going back through the rounds, a spliced node's total
is its own share plus that of the child it had.  A tree of n nodes takes about log n
rounds, however long a conversation is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.tables import stored

ROOT = bytes(16)
EMPTY_DIGEST = sha256(b"").hexdigest()


def openings(turns: DataFrame, conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for every conversation and number of its first turns, none included.

    Columns: ``conv_id``, ``depth`` (that number), ``node`` (fingerprint of these turns),
    ``parent`` (that of one turn less), ``chars`` (code points of the last of them) and
    ``ends`` (whether the conversation has no more).  Only fingerprints are shuffled.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    turn = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    said = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), turn.alias("key"), F.length(text).cast("long").alias("chars"))
    # A row without a key says that a conversation exists; it sorts before the turns.
    named = conversations.select(F.col(conv_col).alias("conv"), F.lit(None).cast(said.schema["turn"].dataType), F.lit(None).cast("string"), F.lit(None).cast("long"))
    rows = said.unionAll(named).where("conv is not null").repartition("conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), F.col("key").asc_nulls_first())
    names = ["conv_id", "depth", "node", "parent", "chars", "ends"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple | None = None  # the row of the newest turn, until it is known whether another follows
        for batch in batches:
            out = []
            for conv, key, chars in zip(*(batch.column(c).to_pylist() for c in ("conv", "key", "chars")), strict=True):
                if last is None or last[0] != conv:
                    if last is not None:
                        out.append((*last, True))
                    last = (conv, 0, ROOT, None, 0)
                if key is not None:
                    out.append((*last, False))
                    _, depth, node, *_ = last
                    last = (conv, depth + 1, blake2b(node + key.encode(), digest_size=16).digest(), node, chars)
            yield table_of(out, batch.schema.field("conv").type)
        if last is not None:
            yield table_of([(*last, True)], batch.schema.field("conv").type)

    def table_of(rows: list[tuple], conv: pa.DataType) -> pa.RecordBatch:
        types = [conv, pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return rows.mapInArrow(run, f"conv_id {said.schema['conv'].dataType.simpleString()}, depth long, node binary, parent binary, chars long, ends boolean")


def subtree_totals(tree: DataFrame, *values: str) -> DataFrame:
    """Sum of each value over the subtree of every node, the node itself included.

    ``tree`` has a row for each node: ``node``, its ``parent`` (null at a root) and the
    values.  Returns ``node`` and the totals under the same names.
    """
    live = tree.select("node", "parent", *values)
    raked: list[DataFrame] = []
    spliced: list[DataFrame] = []
    while True:
        parents = live.select(F.col("parent").alias("node"), F.lit(True).alias("inner")).where("node is not null").distinct()
        marked = stored(live.join(parents, "node", "left"), "tree-leaves")
        raked.append(marked.where("inner is null").select("node", *values))
        inner = F.col("inner").isNotNull()
        below = marked.groupBy(F.col("parent").alias("node")).agg(
            F.count_if(inner).alias("children"), F.min(F.when(inner, F.col("node"))).alias("child"), *(F.sum(F.when(inner, 0).otherwise(F.col(v))).alias(f"raked_{v}") for v in values)
        )
        rest = marked.where(inner).join(below, "node").select("node", "parent", "children", "child", *((F.col(v) + F.col(f"raked_{v}")).alias(v) for v in values))
        rest = stored(rest, "tree-inner-nodes")
        if rest.isEmpty():
            break
        # Of neighbours in a chain, the one with the smallest number goes; two that touch never go at once.
        chain = rest.where("children = 1 and parent is not null").withColumn("number", F.xxhash64("node", F.lit(len(spliced))))
        number = chain.select("node", "number")
        out = chain.join(number.toDF("parent", "above"), "parent", "left").join(number.toDF("child", "under"), "child", "left")
        out = stored(out.where("number < coalesce(above, number + 0.5) and number < coalesce(under, number + 0.5)").select("node", "parent", "child", *values), "tree-chains")
        spliced.append(out)
        moved = out.select(F.col("node").alias("parent"), F.col("parent").alias("over"))
        gained = out.groupBy(F.col("parent").alias("node")).agg(*(F.sum(v).alias(f"gained_{v}") for v in values))
        live = rest.join(out, "node", "left_anti").join(moved, "parent", "left").join(gained, "node", "left")
        live = live.select("node", F.coalesce("over", "parent").alias("parent"), *((F.col(v) + F.coalesce(f"gained_{v}", F.lit(0))).alias(v) for v in values))

    known = raked.pop()
    for leaves, out in zip(reversed(raked), reversed(spliced), strict=True):
        # A child outlives the node that was spliced out above it, so only later rounds are searched.
        child = known.toDF("child", *(f"child_{v}" for v in values))
        regained = stored(out.join(child, "child").select("node", *((F.col(v) + F.col(f"child_{v}")).alias(v) for v in values)), "tree-totals")
        known = known.unionAll(regained).unionAll(leaves)
    return known


def members_digest(members: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids (column ``conv_id``) of each ``node``, in ascending order: columns ``node`` and ``digest``.

    Ids are first joined where they lie after a global sort, so that one task receives
    few, long pieces of a node that very many conversations share.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: list[list] = []
            for node, conv in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
                if not pieces or pieces[-1][0] != node:
                    pieces.append([node, conv, []])
                pieces[-1][2].append(str(conv))
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in pieces], pa.binary()), pa.array([p[1] for p in pieces], batch.schema.field("conv_id").type), pa.array([",".join(p[2]) for p in pieces], pa.string())], ["node", "first", "ids"]
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, sha256()
        for batch in batches:
            out = []
            for current, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if current == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    out.append((node, state.hexdigest()))
                node, state = current, sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([o[0] for o in out], pa.binary()), pa.array([o[1] for o in out], pa.string())], ["node", "digest"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "digest"])

    kind = members.schema["conv_id"].dataType.simpleString()
    order = ["node", "conv_id"]
    pieces = members.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, f"node binary, first {kind}, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(digest, "node binary, digest string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The tree of shared openings of some conversations, one row per node.

    Turns are ordered by ``turn_col``, those without a number first; turns that tie are
    ordered by a fingerprint of their role and text.  A null role or text is an empty one,
    repeated rows are repeated turns, and turns without a conversation id belong to none.
    ``conversations`` (ids in ``conv_col``) may name some without any turn; no
    conversation at all gives no node.

    Columns: ``conv_id`` (smallest member: a conversation that begins with these turns),
    ``depth`` (number of turns, 0 at the root), ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes of the subtree), ``saved_tokens`` (code
    points that members need not repeat, summed over the subtree) and ``ends_sha256``
    (digest of the ids of members that end here).
    """
    rows = stored(openings(turns, turns if conversations is None else conversations.select(conv_col), conv_col, turn_col, role_col, text_col), "conversation-openings")
    nodes = stored(rows.groupBy("node", "parent", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "conversation-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "conversation-children")
    own = nodes.select("node", "parent", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tables = [nodes, subtree_totals(own, "n_leaves", "saved_tokens")]
    whole = reduce(lambda a, b: a.join(b, "node"), tables).join(members_digest(rows.where("ends")), "node", "left").join(above, "parent", "left")
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("digest", F.lit(EMPTY_DIGEST)).alias("ends_sha256"))
