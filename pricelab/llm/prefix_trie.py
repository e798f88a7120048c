"""The trie of conversations that begin alike, with what sharing their beginnings saves.

Conversations are sorted by their turns and cut into shards.  A shard's part of
the trie is one row of parentheses, an opening one for each new turn; the range
minimum of blocks of its excess leads from an opening parenthesis to the closing
one, which bounds the subtree.  The number of ``()`` pairs before each place
counts leaves, and running sums of what each node saves give subtrees' savings.
Nodes that two shards can share lie on the shards' first and last paths; only
these are merged, by sums that count a node once.

* null role or text counts as empty; turns are ordered by ``turn``, null first, and by
  their content where that ties; repeated rows are turns of their own;
* a conversation given without turns ends at the root; rows without a conversation are left out;
* no conversations: no nodes; extra columns are ignored.

Only a 16-byte digest and the length of each turn are sorted, so a conversation
takes about 20 bytes a turn in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: A shard holds up to 2 to this power conversations.
SHARD_BITS = 14
SUMS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
NODE = f"conv_id bigint, depth bigint, parent_conv_id bigint, {', '.join(f'{n} bigint' for n in SUMS)}, ends_sha256 string, node string, parent string"
SHARD_NODE = f"{NODE}, ends string, shard bigint"


def first_below(values: np.ndarray, start: np.ndarray, limit: np.ndarray, width: int = 32) -> np.ndarray:
    """For each start, the first place from there on whose value is below its limit; there must be one."""
    at, waiting, far = start.copy(), np.arange(len(start)), []
    while len(waiting):
        waiting = waiting[values[at[waiting]] >= limit[waiting]]
        at[waiting] += 1
        ahead = at[waiting] % width == 0
        far.append(waiting[ahead])
        waiting = waiting[~ahead]
    far = np.concatenate([np.zeros(0, np.int64), *far])
    if len(far):
        minima = np.minimum.reduceat(values, np.arange(0, len(values), width))
        at[far] = first_below(minima, at[far] // width, limit[far]) * width
        while len(far := far[values[at[far]] >= limit[far]]):
            at[far] += 1
    return at


def range_minimum(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The smallest value of each range, from minima over ranges of doubling length."""
    level = np.frexp((stop - start).astype(float))[1] - 1
    out = np.empty(len(start), values.dtype)
    for k in range(level.max(initial=-1) + 1):
        at = level == k
        out[at] = np.minimum(values[start[at]], values[stop[at] - (1 << k)])
        values = np.minimum(values[: -(1 << k)], values[1 << k :])
    return out


def common_turns(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many turns each conversation begins with that the one before it begins with too."""
    shared = np.zeros(len(lengths), np.int64)
    shortest = np.minimum(lengths[1:], lengths[:-1])
    waiting, depth = np.flatnonzero(shortest > 0) + 1, 0
    while len(waiting):
        waiting = waiting[codes[starts[waiting] + depth] == codes[starts[waiting - 1] + depth]]
        depth += 1
        shared[waiting] = depth
        waiting = waiting[shortest[waiting - 1] > depth]
    return shared


def path_names(keys: list[bytes]) -> np.ndarray:
    """A name for the node at each depth of a path, equal in all shards."""
    running = hashlib.sha256()
    names = [running.hexdigest()]
    for key in keys:
        running.update(key)
        names.append(running.hexdigest())
    return np.array(names, object)


def shard_nodes(convs: pa.Table, before: pa.Table) -> pa.Table:
    """The nodes of one shard; ``before`` holds the path of the conversation sorted before it, if any.

    A node that earlier shards have too adds only what they did not count.
    """
    convs = convs.sort_by("place")
    ids = convs["conv_id"].to_numpy()
    shard = int(convs["place"][0].as_py()) >> SHARD_BITS
    paths = pa.concat_arrays([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in (before["path"], convs["path"].cast(before["path"].type))])
    turns = paths.flatten()
    keys, sizes = turns.field("key"), turns.field("size").to_numpy()
    codes = keys.dictionary_encode().indices.to_numpy()
    lengths = paths.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    shared = common_turns(codes, starts, lengths)
    # Depth down to which earlier shards have this one's first path, and whether they count a leaf at its end.
    known, leaf_before = -1, False
    if len(before):
        known, leaf_before = shared[1], shared[1] == lengths[0]
        starts, lengths, shared = starts[1:], lengths[1:], shared[1:]

    # The first conversation opens the root and its whole path; each later one closes and opens what differs.
    n = len(ids)
    shared = shared.copy()
    shared[0] = -1
    opened = lengths - shared
    closed = np.append(np.append(0, lengths[:-1] - shared[1:]), lengths[-1] + 1)
    bits = np.repeat(np.tile([False, True], n + 1)[:-1], np.ravel(np.column_stack([closed, np.append(opened, 0)]))[:-1])
    excess = np.cumsum(np.where(bits, 1, -1))
    opening = np.flatnonzero(bits)
    closing = first_below(excess, opening + 1, excess[opening])
    depth = excess[opening] - 1
    first = np.repeat(np.arange(n), opened)
    closer = np.zeros(len(bits), np.int64)
    closer[~bits] = np.repeat(np.arange(n + 1), closed)
    stop = closer[closing]

    count = len(opening)
    node = np.arange(count)
    subtree = (closing - opening + 1) // 2
    by_depth = np.sort(depth * count + node)
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * count + node) - 1] % count
    new = (first > 0) | (depth > known)
    size = np.append(sizes, 0)[np.where(depth > 0, starts[first] + depth - 1, len(sizes))].astype(np.int64)
    pairs = np.cumsum(bits & ~np.append(bits[1:], True))
    saved = np.append(0, np.cumsum((stop - first - new) * size))
    smallest = range_minimum(ids, first, stop)

    # Nodes of the path shared with the shard before, and of the last path, can go on in other shards.
    names = np.full(count, None, object)
    for conv, on_path in ((0, ~new), (n - 1, stop == n)):
        path = path_names(keys.slice(starts[conv], lengths[conv]).to_pylist())
        names[on_path] = path[depth[on_path]]
    inner = np.array([name is None for name in names])
    inner_parent = inner[parent] & (depth > 0)

    last = np.cumsum(opened) - 1
    runs = np.flatnonzero(np.diff(last, prepend=-1))
    text = [str(i) for i in ids.tolist()]
    ends = np.full(count, "", object)
    for start, end in zip(runs.tolist(), [*runs[1:].tolist(), n]):
        ends[last[start]] = ",".join(text[start:end])
    return pa.table({
        "conv_id": smallest, "depth": depth, "parent_conv_id": pa.array(smallest[parent], mask=~inner_parent),
        "n_convs": stop - first, "n_children": np.bincount(parent[new & (depth > 0)], minlength=count),
        "n_leaves": pairs[closing] - pairs[opening] + (bits[opening] & ~bits[opening + 1]) - (~new & leaf_before),
        "saved_bytes": saved[node + subtree] - saved[node],
        "ends_sha256": pa.array([hashlib.sha256(e.encode()).hexdigest() if i else None for e, i in zip(ends, inner)], pa.string()),
        "node": pa.array(names, pa.string()),
        "parent": pa.array(np.where(inner_parent | (depth == 0), None, names[parent]), pa.string()),
        "ends": pa.array(np.where(inner, None, ends), pa.string()), "shard": np.full(count, shard),
    })


def merged_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of rows of the same node, which come in the order of their shards."""
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in NODE.split(", "))])
    open_row, digest, ended = None, None, False

    def closed() -> Iterator[pa.RecordBatch]:
        if open_row:
            yield pa.RecordBatch.from_pylist([open_row | {"ends_sha256": digest.hexdigest()}], schema)

    for batch in batches:
        for row in batch.to_pylist():
            ends = row.pop("ends")
            if open_row and open_row["node"] == row["node"]:
                open_row |= {name: open_row[name] + row[name] for name in SUMS}
                open_row["conv_id"] = min(open_row["conv_id"], row["conv_id"])
            else:
                yield from closed()
                open_row, digest, ended = row, hashlib.sha256(), False
            if ends:
                digest.update(("," * ended + ends).encode())
                ended = True
    yield from closed()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` names further ones by ``conv_id``, such as those without turns.

    A node stands for the first ``depth`` turns of ``n_convs`` conversations, of
    which ``conv_id`` is the smallest; ``parent_conv_id`` is that of the node
    above.  ``n_children`` counts the nodes right below, ``n_leaves`` the nodes of
    the subtree without children.  ``saved_bytes`` is what keeping the last turn's
    text once, not ``n_convs`` times, saves in the whole subtree.  ``ends_sha256``
    is the digest of the ids of the conversations that end here, in order, joined
    by commas.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    hashed = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", key.alias("key"), F.octet_length(text).alias("size")).alias("t"))
    paths = hashed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("path"))
    if conversations is not None:
        named = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        paths = paths.join(named, "conv_id", "full")
    path = F.transform(F.coalesce("path", F.array().cast(paths.schema["path"].dataType)), lambda t: F.struct(t["key"].alias("key"), t["size"].alias("size")))
    placed = paths.select("conv_id", path.alias("path")).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    placed = stored(placed.withColumn("place", F.monotonically_increasing_id()), "sorted-conversations")

    shard = F.shiftright("place", SHARD_BITS)
    last = placed.groupBy(shard.alias("shard")).agg(F.max_by("path", "place").alias("path"))
    before = last.select("shard", F.lag("path").over(Window.orderBy("shard")).alias("path")).filter("path IS NOT NULL")
    nodes = placed.withColumn("shard", shard).groupBy("shard").cogroup(before.groupBy("shard")).applyInArrow(shard_nodes, SHARD_NODE)
    nodes = stored(nodes, "trie-nodes")

    shared = nodes.filter("node IS NOT NULL").repartition("node").sortWithinPartitions("node", "shard")
    shared = stored(shared.drop("shard").mapInArrow(merged_nodes, NODE), "shared-nodes")
    every = nodes.filter("node IS NULL").drop("ends", "shard").unionByName(shared)
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    named = every.filter("parent IS NOT NULL").drop("parent_conv_id").join(above, "parent").withColumnRenamed("above", "parent_conv_id")
    return every.filter("parent IS NULL").unionByName(named).drop("node", "parent")
