"""The tree of common beginnings of conversations, with totals over every subtree.

A node stands for a sequence of first turns; its members are the
conversations that begin with them.  Totals over subtrees tell how many
different continuations a beginning has, and how many words a cache of common
beginnings would save.

A tree may be one long chain or a root with millions of children, so totals
are not passed up level by level.  The forest of parent links is split into
parts, and each part by its centroid, the node whose removal leaves no piece
larger than half: what lies below the centroid is added up and credited to
the nodes on its path to the top of the part, and the pieces are split in
turn.  A node is thus reached a logarithmic number of times, however deep
the tree is.  Parts are chosen by size: subtrees small enough for a task come
first, then the nodes above them, which are few, as one smaller forest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.words import slices
from repopulse.operators.hot_keys import join_values
from repopulse.session import scratch_dir, ship_package

# Nodes of a part that one task splits by itself.
PART_NODES = 1 << 12
# Ids of this many neighbouring numbers are joined before they are shuffled.
ID_BITS = 12
TOTALS = ("n_leaves", "saved_tokens")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read again."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _digested(turns: DataFrame) -> DataFrame:
    """Each turn with a digest of its role and text in place of them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            roles, texts = ([value or b"" for value in batch[c].to_pylist()] for c in ("role", "text"))
            digests = [xxhash.xxh3_128_digest(b"%d %s %s" % (len(r), r, t)) for r, t in zip(roles, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch["conv"], batch["turn"], pa.array(digests, pa.binary()), pa.array([len(t.split()) for t in texts], pa.int64())],
                names=["conv", "turn", "content", "n_words"],
            )

    return turns.mapInArrow(read, f"conv long, turn {turns.schema['turn'].dataType.simpleString()}, content binary, n_words long")


def _paths(turns: DataFrame) -> DataFrame:
    """The node of every turn: ``(conv, depth, node, parent, n_words)``.

    A node is named by a digest of all turns up to it.  Conversations are read
    turn by turn, so a long one takes no more memory than a short one.
    """
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = node = None
        depth = 0
        for batch in slices(batches, 4096):
            rows = []
            for owner, content in zip(batch["conv"].to_pylist(), batch["content"].to_pylist()):
                if owner != conv:
                    conv, node, depth = owner, None, 0
                parent, depth = node, depth + 1
                node = xxhash.xxh3_128_digest((parent or b"") + content)
                rows.append((depth, node, parent))
            depths, nodes, parents = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["conv"], pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), batch["n_words"]],
                names=["conv", "depth", "node", "parent", "n_words"],
            )

    in_order = turns.repartition("conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "content")
    return in_order.select("conv", "content", "n_words").mapInArrow(
        chain, "conv long, depth long, node binary, parent binary, n_words long"
    )


def centroid_totals(parents: list[int | None], values: list[tuple[int, ...]]) -> list[list[int]]:
    """The sum of ``values`` over the subtree of each node of a forest.

    Parents are given by number, or None, and stand before their children.
    """
    totals = [[0] * len(v) for v in values]
    trees: dict[int, list[int]] = {}
    top: list[int] = []
    for node, parent in enumerate(parents):
        top.append(node if parent is None else top[parent])
        trees.setdefault(top[node], []).append(node)
    parts = list(trees.values())
    while parts:
        part = parts.pop()
        size = dict.fromkeys(part, 1)
        for node in reversed(part[1:]):
            size[parents[node]] += size[node]
        centroid = next(node for node in reversed(part) if 2 * size[node] > len(part))
        # Pieces: what is above the centroid, and one per child of it.
        piece = {}
        pieces: dict[int, list[int]] = {}
        for node in part:
            if node == part[0] or parents[node] == centroid:
                piece[node] = node
            else:
                piece[node] = piece[parents[node]]
            if node == centroid:
                piece[node] = centroid
            else:
                pieces.setdefault(piece[node], []).append(node)
        above = pieces.get(part[0], []) if centroid != part[0] else []
        below = [values[centroid], *(values[n] for p in pieces.values() if p is not above for n in p)]
        total = [sum(column) for column in zip(*below)]
        node = centroid
        while True:
            totals[node] = [a + b for a, b in zip(totals[node], total)]
            if node == part[0]:
                break
            node = parents[node]
        parts.extend(pieces.values())
    return totals


def _part_totals(nodes: DataFrame) -> DataFrame:
    """Totals within each part; a parent outside the part does not count."""

    def add(part: pa.Table) -> pa.Table:
        part = part.sort_by("depth")
        number = {node: i for i, node in enumerate(part["node"].to_pylist())}
        parents = [number.get(p) for p in part["parent"].to_pylist()]
        totals = centroid_totals(parents, list(zip(*(part[c].to_pylist() for c in TOTALS))))
        return pa.table({
            "node": part["node"], "parent": part["parent"],
            "top": pa.array([p is None for p in parents]),
            **{c: pa.array(column, pa.int64()) for c, column in zip(TOTALS, zip(*totals))},
        })

    return nodes.select("part", "node", "parent", "depth", *TOTALS).groupBy("part").applyInArrow(
        add, "node binary, parent binary, top boolean, " + ", ".join(f"{c} long" for c in TOTALS)
    )


def subtree_totals(nodes: DataFrame, paths: DataFrame, part_nodes: int = PART_NODES) -> DataFrame:
    """Sums of the ``TOTALS`` columns over the subtree of every node.

    ``nodes`` are ``(node, parent, depth, conv, *TOTALS)``, where ``conv`` is
    any member; ``paths`` has the nodes of every member as ``(conv, depth,
    node)``.  Returns ``(node, *TOTALS)``.
    """
    done = []
    rest = _stored(nodes, "trie-rest")
    while rest.count() > part_nodes:
        # Of a subtree, the nodes of all members' paths are at least as many
        # as its nodes.  Where they are few enough, a task takes the subtree.
        depths = paths.groupBy("conv").agg(F.max("depth").alias("last"))
        weights = (
            paths.join(depths, "conv").groupBy("node")
            .agg(F.sum(F.col("last") - F.col("depth") + 1).alias("weight"))
        )
        small = _stored(weights.select("node", (F.col("weight") <= part_nodes).alias("small")), "trie-small")
        marked = _stored(join_values(paths, small, "node"), "trie-paths")
        tops = marked.where("small").groupBy("conv").agg(F.min(F.struct("depth", "node"))["node"].alias("part"))
        added = _stored(_part_totals(rest.join(small.where("small"), "node").join(tops, "conv")), "trie-totals")
        done.append(added.select("node", *TOTALS))
        below = added.where("top and parent is not null").groupBy("parent").agg(
            *[F.sum(c).alias(f"{c}_below") for c in TOTALS]
        ).withColumnRenamed("parent", "node")
        rest = _stored(
            rest.join(small.where("not small").select("node"), "node").join(below, "node", "left").select(
                "node", "parent", "depth", "conv",
                *[(F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).alias(c) for c in TOTALS],
            ),
            "trie-rest",
        )
        paths = marked.where("not small").select("conv", "depth", "node")
    last = _part_totals(rest.withColumn("part", F.lit(None).cast("binary"))).select("node", *TOTALS)
    for part in done:
        last = last.union(part)
    return last


def _list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of each node's ``conv``, as ``(node, ends_sha256)``.

    Ids are joined in small groups first; the groups pass through the digest
    one by one, so a node may have any number of ids.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [state.hexdigest()]})

        for batch in batches:
            for owner, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if state is not None and owner == node:
                    state.update(b",")
                else:
                    if state is not None:
                        yield finished()
                    node, state = owner, hashlib.sha256()
                state.update(ids.encode())
        if state is not None:
            yield finished()

    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",")
    groups = ends.groupBy("node", F.shiftright("conv", ID_BITS).alias("group")).agg(ids.alias("ids"))
    return groups.repartition("node").sortWithinPartitions("node", "group").select("node", "ids").mapInArrow(
        digest, "node binary, ends_sha256 string"
    )


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
    role: str = "role", text: str = "text", part_nodes: int = PART_NODES,
) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    Turns are ordered by ``turn``, null first; equal ones in an order that
    depends on their content alone.  A null role or text counts as empty.
    ``conversations`` may name ids, so that those without turns count too;
    they are members of the root alone.  Turns with a null id belong to no
    conversation and are left out.  Other columns are ignored, and without
    any conversation there are no rows.

    Returns, with ids as numbers: ``conv_id``, the smallest member; ``depth``,
    the number of turns; ``parent_conv_id``, the parent's ``conv_id``, null
    for the root; ``n_convs``, all members; ``n_children``; ``n_leaves``, the
    childless nodes of the subtree; ``saved_tokens``, the words that need not
    be read again if every beginning in the subtree is read once; and
    ``ends_sha256``, a digest of the members that end here.
    """
    ship_package(turns.sparkSession)
    given = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"), F.col(turn).alias("turn"),
        *[F.col(c).cast("binary").alias(name) for c, name in ((role, "role"), (text, "text"))],
    )
    paths = _stored(_paths(_digested(given)), "trie-turns")
    nodes = _stored(
        paths.groupBy("node").agg(
            F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"),
            *[F.first(c).alias(c) for c in ("depth", "parent", "n_words")],
        ),
        "trie-nodes",
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("n_single")
    )
    n_children = F.coalesce("n_children", F.lit(0))
    trie = _stored(nodes.join(children, "node", "left").withColumn("n_children", n_children), "trie-children")

    # Below a node with one member there is a single leaf and nothing to save,
    # so only nodes with several members need totals.
    leaves = F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_single")).cast("long")
    shared = trie.where("n_convs > 1")
    saved = ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens")
    common = paths.select("conv", "depth", "node")
    common = join_values(common, shared.select("node", F.lit(True).alias("shared")), "node").where("shared").drop("shared")
    totals = subtree_totals(
        shared.select("node", "parent", "depth", "conv", leaves.alias("n_leaves"), saved), common, part_nodes
    )

    ends = paths.groupBy("conv").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    if conversations is not None:
        ids = conversations.select(F.col(key).cast("long").alias("conv")).where("conv is not null").distinct()
        ends = ids.join(ends, "conv", "full")
    ends = _stored(ends, "trie-ends")
    digests = _stored(_list_digests(ends.withColumn("node", F.coalesce("node", F.lit(b"")))), "trie-digests")

    above = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    first = ends.agg(F.min("conv").alias("root_conv"), F.count(F.lit(1)).alias("root_convs")).where("root_convs > 0")
    below = join_values(trie, above, "parent").join(totals, "node", "left").crossJoin(F.broadcast(first)).select(
        "node", F.col("conv").alias("conv_id"), "depth", F.coalesce("parent_conv", "root_conv").alias("parent_conv_id"),
        "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
    )
    whole = trie.agg(
        F.count_if(F.col("depth") == 1).alias("n_children"), F.greatest(F.lit(1), F.count_if(F.col("n_children") == 0)).alias("n_leaves"),
        F.coalesce(F.sum((F.col("n_convs") - 1) * F.col("n_words")), F.lit(0)).alias("saved_tokens"),
    )
    root = first.crossJoin(F.broadcast(whole)).select(
        F.lit(b"").alias("node"), F.col("root_conv").alias("conv_id"), F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), F.col("root_convs").alias("n_convs"),
        "n_children", "n_leaves", "saved_tokens",
    )
    nobody = F.sha2(F.lit(b""), 256)
    return below.union(root).join(digests, "node", "left").select(
        *below.columns[1:], F.coalesce("ends_sha256", nobody).alias("ends_sha256")
    )
