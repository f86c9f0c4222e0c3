"""The prefix trie of conversations: which of them begin with the same turns, and what sharing that saves.

Conversations are read in shards of neighbouring ids. A shard is indexed vertically: for each position and
turn a bitset of its conversations. Going down depth first, a node's bitset intersected with the postings of
the next position gives its children, their sizes and the conversations that end there. A node is known by a
digest of its turns, so nodes that several shards share are put together afterwards: first to learn each
node's size everywhere, then, back in the shards, to sum up subtrees, where each node counts in one shard
only. No step gathers the members of a node; what a task holds is bounded by a shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Turns per shard; a conversation is never cut, so a longer one is a shard of its own.
SHARD_TURNS = 20_000

SHARD_NODES = (
    "shard long, at long, last long, parent long, path binary, depth long, words long, first_conv long, n_here long, "
    "n_ending long, ends string"
)
PARTIAL_NODES = (
    "path binary, shard long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends string"
)
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string"
)


def word_count(text: str) -> Column:
    """Words between white space of ASCII."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def digested_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, key, words): texts are replaced by digests before anything is moved."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    # The length of the role keeps role and text apart.
    key = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))
    return turns.select("conv_id", "turn", key.alias("key"), word_count("text").alias("words"))


def shard_nodes(convs: np.ndarray, keys: list[bytes | None], words: np.ndarray) -> dict[str, list]:
    """All trie nodes of one shard in depth-first order, from its turns sorted by conversation and place.

    A turnless conversation has one row without a key.
    """
    starts = np.flatnonzero(np.append(True, convs[1:] != convs[:-1]))
    members = [convs[s].item() for s in starts]
    sizes = [0 if keys[s] is None else int(e - s) for s, e in zip(starts, np.append(starts[1:], len(convs)))]
    postings: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for c, (start, size) in enumerate(zip(starts.tolist(), sizes)):
        ending[size] = ending.get(size, 0) | 1 << c
        for position in range(size):
            place = position, keys[start + position]
            postings[place] = postings.get(place, 0) | 1 << c
    out: dict[str, list] = {c: [] for c in ("last", "parent", "path", "depth", "words", "first_conv", "n_here", "n_ending", "ends")}
    stack = [((1 << len(members)) - 1, 0, b"", -1, 0)]
    while stack:
        inside, depth, path, parent, cost = stack.pop()
        at = len(out["path"])
        ends = inside & ending.get(depth, 0)
        first = (inside & -inside).bit_length() - 1
        for name, value in (("last", at), ("parent", parent), ("path", path), ("depth", depth), ("words", cost),
                            ("first_conv", members[first]), ("n_here", inside.bit_count()), ("n_ending", ends.bit_count())):
            out[name].append(value)
        listed = []
        while ends:
            lowest = ends & -ends
            listed.append(str(members[lowest.bit_length() - 1]))
            ends ^= lowest
        out["ends"].append(",".join(listed))
        rest = inside & ~ending.get(depth, 0)
        while rest:
            turn = int(starts[(rest & -rest).bit_length() - 1]) + depth
            child = rest & postings[depth, keys[turn]]
            stack.append((child, depth + 1, hashlib.md5(path + keys[turn]).digest(), at, int(words[turn])))
            rest &= ~child
    for at in range(len(out["path"]) - 1, 0, -1):
        parent = out["parent"][at]
        out["last"][parent] = max(out["last"][parent], out["last"][at])
    return out


def index_shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Nodes of every shard of a partition whose rows are sorted by conversation and place."""
    schema = pa.schema([("shard", pa.int64()), ("at", pa.int64()), ("last", pa.int64()), ("parent", pa.int64()),
                        ("path", pa.binary()), ("depth", pa.int64()), ("words", pa.int64()), ("first_conv", pa.int64()),
                        ("n_here", pa.int64()), ("n_ending", pa.int64()), ("ends", pa.string())])

    def indexed(rows: pa.Table) -> pa.RecordBatch:
        convs = rows["conv_id"].to_numpy()
        nodes = shard_nodes(convs, rows["key"].to_pylist(), rows["words"].to_numpy())
        count = len(nodes["path"])
        nodes |= {"shard": [convs[0].item()] * count, "at": range(count)}
        return pa.record_batch([pa.array(nodes[f.name], f.type) for f in schema], schema=schema)

    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        while len(held) > shard_turns:
            convs = held["conv_id"].to_numpy()
            # The last conversation may go on in the next batch.
            cut = int(np.searchsorted(convs, convs[shard_turns])) or int(np.searchsorted(convs, convs[0], side="right"))
            if cut == len(held):
                break
            yield indexed(held[:cut])
            held = held[cut:]
    if held is not None and len(held):
        yield indexed(held)


def subtree_sums(nodes: pd.DataFrame) -> pd.DataFrame:
    """What one shard adds to the children, leaves and saved words of its nodes.

    A node counts where its smallest member lies, so over all shards it counts once.
    """
    nodes = nodes.sort_values("at")
    own = (nodes["first_conv"] == nodes["conv_id"]).to_numpy()
    parent, last = nodes["parent"].to_numpy(), nodes["last"].to_numpy()

    def below(values: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(np.where(own, values, 0)))
        return total[last + 1] - total[:-1]

    conv = nodes["conv_id"].to_numpy()
    return pd.DataFrame({
        "path": nodes["path"], "shard": nodes["shard"], "conv_id": conv, "depth": nodes["depth"],
        "parent_conv_id": pd.array(np.where(parent < 0, 0, conv[parent]), dtype="Int64").copy() if len(nodes) else [],
        "n_convs": nodes["n_convs"],
        "n_children": np.bincount(parent[own & (parent >= 0)], minlength=len(nodes)),
        "n_leaves": below((nodes["n_ending_all"] == nodes["n_convs"]).to_numpy().astype(np.int64)),
        "saved_tokens": below(((nodes["n_convs"] - 1) * nodes["words"]).to_numpy()),
        "ends": nodes["ends"],
    })


def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from the shards' rows, sorted by node and shard.

    Lists of ending conversations are digested as they pass, so their length does not matter.
    """
    fields = ("conv_id", "depth", "parent_conv_id", "n_convs")
    sums = ("n_children", "n_leaves", "saved_tokens")
    types = [(name, pa.int64()) for name in (*fields, *sums)] + [("ends_sha256", pa.string())]
    node, digest, some = None, None, False
    done: list[dict] = []

    def closed() -> None:
        if node is not None:
            done.append({name: node[name] for name in (*fields, *sums)} | {"ends_sha256": digest.hexdigest()})

    for batch in batches:
        for row in batch.to_pylist():
            if node is None or row["path"] != node["path"]:
                closed()
                node, digest, some = row, hashlib.sha256(), False
            else:
                for name in sums:
                    node[name] += row[name]
            if row["ends"]:
                digest.update((("," if some else "") + row["ends"]).encode())
                some = True
        yield pa.RecordBatch.from_pylist(done, pa.schema(types))
        done = []
    closed()
    yield pa.RecordBatch.from_pylist(done, pa.schema(types))


def prefix_trie(turns: DataFrame, turnless: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A conversation's turns count in the order of ``turn``, null first; turns equal in ``turn`` follow in the
    order of a digest, and repeated rows are turns of their own. Null roles and texts are empty ones, rows
    without a conv_id are left out. ``turnless`` lists conversations (conv_id) without any turn.

    A node is the sequence of the first ``depth`` turns of its members; the root has none. Returns conv_id
    (smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves (nodes without children below or
    at the node), saved_tokens (words that need not be computed again below or at the node, when each
    distinct beginning is computed once) and ends_sha256 (SHA-256 of the ids of the conversations that end
    there, ascending, joined by commas). Without conversations there is no root.
    """
    rows = digested_turns(turns).withColumn("there", F.lit(True))
    if turnless is not None:
        alone = turnless.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        rows = rows.unionByName(alone.withColumn("there", F.lit(False)), allowMissingColumns=True)
    rows = rows.withColumn("words", F.coalesce("words", F.lit(0)))
    sharded = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "key")
    nodes = sharded.select("conv_id", "key", "words").mapInArrow(
        lambda batches: index_shards(batches, shard_turns), SHARD_NODES)
    everywhere = Window.partitionBy("path")
    nodes = nodes.withColumns({
        "conv_id": F.min("first_conv").over(everywhere), "n_convs": F.sum("n_here").over(everywhere),
        "n_ending_all": F.sum("n_ending").over(everywhere),
    })
    partial = nodes.groupBy("shard").applyInPandas(subtree_sums, PARTIAL_NODES)
    whole = partial.repartition("path").sortWithinPartitions("path", "shard").mapInArrow(put_together, NODES)
    return whole.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))
