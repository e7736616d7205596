"""The tree of openings that conversations share, with totals for every node.

A conversation is the sequence of its turns; two conversations share a node for
each opening they have in common. The tree tells how much of the work on a set
of conversations, such as computing attention states, can be shared.

Spark sorts the distinct conversations, so that each partition holds one range
of prefixes. A task packs its range into a double-array trie (a child lies at
its parent's base plus the turn's number, and is checked by its parent's
place), walks all conversations through it level by level and adds up the
totals of the nodes. Only nodes on the edge between two ranges are in more
than one task. They are few, and Spark merges their totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.workdir import ensure_checkpoint_dir, stored

#: Characters of a turn's mark: a digest of role and text, and the text's length in hexadecimal.
_DIGEST, _MARK = 32, 40
#: Characters of marks that one range holds on average, members per stored row, and the most edge nodes to broadcast.
_RANGE, _BLOCK, _FEW = 16_000_000, 1_024, 200_000

_NODES = (
    "node string, upper string, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string"
)
_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_mark(role: Column, text: Column) -> Column:
    """A short text that stands for a turn: equal for equal role and text (null as empty), and holding the text's length."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.length(text)), _MARK - _DIGEST, "0"))


def conversation_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and the marks of its ``turns``, from rows (``conv_id``, ``turn``, ``role``, ``text``).

    Turns come in order of ``turn``, null first; equal ones in an order of their
    own that is the same in every run. Rows without a ``conv_id`` are left out.
    """
    marked = rows.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", turn_mark(F.col("role"), F.col("text")).alias("mark")).alias("at"))
    return marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).getField("mark").alias("turns"))


class _Trie:
    """A double-array trie, filled level by level."""

    def __init__(self, codes: int):
        self.base = np.zeros(2 * codes + 2, dtype=np.int64)
        self.check = np.full(len(self.base), -1, dtype=np.int64)
        self.check[0] = 0  # the root's place
        self.full = 1  # all places before this one are taken

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, dtype=np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, dtype=np.int64)])

    def _free(self, wanted: int) -> np.ndarray:
        """At least ``wanted`` free places, the first there are."""
        span = 2 * wanted + 64
        while True:
            self._grow(self.full + span)
            found = self.full + np.flatnonzero(self.check[self.full : self.full + span] < 0)
            if len(found) >= wanted:
                return found
            span *= 2

    def _fitted(self, codes: np.ndarray) -> int:
        """A base that puts all of ``codes``, which rise, on free places."""
        starts = self._free(16)
        self._grow(int(starts[-1] + codes[-1] - codes[0]) + 1)
        fits = (self.check[starts[:, None] + (codes - codes[0])] < 0).all(axis=1)
        if fits.any():
            return int(starts[fits.argmax()] - codes[0])
        end = len(self.check)
        self._grow(int(end + codes[-1] - codes[0]) + 1)
        return int(end - codes[0])

    def insert(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Add children: pairs of a parent's place and a turn's number, each once, those of one parent together."""
        starts = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        sizes = np.diff(np.r_[starts, len(parents)])
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            parent, own = parents[start], codes[start : start + size]
            self.base[parent] = self._fitted(np.sort(own))
            self.check[self.base[parent] + own] = parent
        alone = starts[sizes == 1]
        if len(alone):
            places = self._free(len(alone))[: len(alone)]
            self.base[parents[alone]] = places - codes[alone]
            self.check[places] = parents[alone]
            self.full = int(places[-1]) + 1

    def step(self, places: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Where each of ``places`` leads by its turn."""
        found = self.base[places] + codes
        assert (self.check[found] == places).all()
        return found


def _dense(marks: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Turns numbered in the order in which the levels of the tree meet them, so that siblings lie close; and their text lengths."""
    order = np.argsort(levels, kind="stable")
    distinct, first, number = np.unique(marks[order], return_index=True, return_inverse=True)
    rank = np.empty(len(distinct), dtype=np.int64)
    rank[np.argsort(first)] = np.arange(len(distinct))
    codes = np.empty(len(marks), dtype=np.int64)
    codes[order] = rank[number]
    lengths = np.empty(len(distinct), dtype=np.int64)
    lengths[rank] = [int(mark[_DIGEST:], 16) for mark in distinct.tolist()]
    return codes, lengths


def _range_nodes(paths: list[str], members: np.ndarray, least: np.ndarray, ends: list[str], before: int, after: int) -> pa.RecordBatch:
    """The nodes of one range of sorted distinct conversations.

    Its first conversation has ``before`` turns in common with the last one of
    the range before it, its last one ``after`` turns with the range after it
    (-1 where there is no such range). Nodes in common carry a key, and totals
    that add up over the ranges.
    """
    depths = np.array([len(p) // _MARK for p in paths])
    starts = np.cumsum(depths) - depths
    marks = np.frombuffer("".join(paths).encode(), dtype=f"S{_MARK}")
    codes, lengths = _dense(marks, np.arange(len(marks)) - np.repeat(starts, depths))

    trie, active, places = _Trie(len(lengths)), np.arange(len(paths)), np.zeros(len(paths), dtype=np.int64)
    levels, depth = [], 0
    while len(active):
        runs = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
        levels.append((places[runs], active[runs], np.add.reduceat(members[active], runs), np.minimum.reduceat(least[active], runs), places[-1], active[-1]))
        deeper = depths[active] > depth
        active, places = active[deeper], places[deeper]
        if len(active):
            own = codes[starts[active] + depth]
            new = np.r_[True, (places[1:] != places[:-1]) | (own[1:] != own[:-1])]
            trie.insert(places[new], own[new])
            places = trie.step(places, own)
        depth += 1

    at = np.concatenate([level[0] for level in levels])
    first = np.concatenate([level[1] for level in levels])
    count = np.concatenate([level[2] for level in levels])
    smallest = np.concatenate([level[3] for level in levels])
    sizes = [len(level[0]) for level in levels]
    depth = np.repeat(np.arange(len(levels)), sizes)
    row = np.full(len(trie.check), -1, dtype=np.int64)
    row[at] = np.arange(len(at))
    parent = row[trie.check[at]]
    last = np.zeros(len(at), dtype=bool)
    last[[row[level[4]] for level in levels if level[5] == len(paths) - 1]] = True

    # A node that the range before also has counts as its own there, not here.
    inherited = (first == 0) & (depth <= before)
    continued = last & (depth <= after)
    length = np.zeros(len(at), dtype=np.int64)
    length[1:] = lengths[codes[starts[first[1:]] + depth[1:] - 1]]
    saved = count * length - np.where(inherited, 0, length)
    children = np.bincount(parent[1:], weights=~inherited[1:], minlength=len(at)).astype(np.int64)
    inside = np.bincount(parent[1:], minlength=len(at))
    leaves = ((inside == 0) & ~continued).astype(np.int64)
    stops = np.cumsum(sizes)
    for low, high in zip(stops[-2::-1], stops[:0:-1]):
        np.add.at(saved, parent[low:high], saved[low:high])
        np.add.at(leaves, parent[low:high], leaves[low:high])

    edge = inherited | continued
    keys: list[str | None] = [None] * len(at)
    for path, limit, chosen in ((paths[0], before, first == 0), (paths[-1], after, last)):
        digest = hashlib.md5()
        for node in np.flatnonzero(chosen & (depth <= limit)).tolist():
            digest.update(path[max(int(depth[node]) - 1, 0) * _MARK : int(depth[node]) * _MARK].encode())
            keys[node] = digest.copy().hexdigest()
    top = edge[parent]
    top[0] = False
    return pa.record_batch([
        pa.array(keys, pa.string()), pa.array([keys[p] if t else None for p, t in zip(parent.tolist(), top.tolist())], pa.string()),
        pa.array(depth), pa.array(smallest), pa.array(smallest[parent], mask=top | (depth == 0)), pa.array(count), pa.array(children),
        pa.array(leaves), pa.array(saved), pa.array([ends[f] if depths[f] == d else None for f, d in zip(first.tolist(), depth.tolist())], pa.string()),
    ], [c.split()[0] for c in _NODES.split(", ")])


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """Every node of the tree of ``conversations`` (``conv_id`` long, ``turns`` marks), the textless root included.

    * ``conv_id``, ``depth``: the smallest member, and how many turns its members share
    * ``parent_conv_id``: the parent's ``conv_id``; null for the root
    * ``n_convs``, ``n_children``, ``n_leaves``: members, children, and childless nodes below it (or itself)
    * ``saved_tokens``: characters that members after a node's first need not repeat, for it and all below it
    * ``ends_sha256``: digest of the ids of members that end here, rising, with commas between

    A conversation without turns is a member of the root. Without conversations there are no nodes.
    """
    spark = conversations.sparkSession
    ensure_checkpoint_dir(spark)
    paths = conversations.select("conv_id", F.array_join("turns", "").alias("path"))
    blocks = paths.groupBy("path", F.expr(f"conv_id div {_BLOCK}").alias("block")).agg(
        F.count("*").alias("members"), F.min("conv_id").alias("least"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    blocks = stored(blocks, "prefix-tree")
    marks = blocks.agg(F.sum(F.length("path"))).first()[0]
    ranges = (marks or 0) // _RANGE + 1
    # Written with its partitions, so that the ranges stay as they are for every later step.
    ordered = blocks.repartitionByRange(ranges, "path").sortWithinPartitions("path", "block").checkpoint()
    ordered = ordered.withColumn("range", F.spark_partition_id())

    ends = sorted(ordered.groupBy("range").agg(F.min("path"), F.max("path")).collect())
    common = {(a[0], b[0]): len(commonprefix([a[2], b[1]])) // _MARK for a, b in zip(ends, ends[1:])}
    before, after = {b: n for (_, b), n in common.items()}, {a: n for (a, _), n in common.items()}

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, members, least, digests, here = [], [], [], [], None
        for batch in batches:
            for here, path, n, smallest, ids in zip(*(batch[c].to_pylist() for c in ("range", "path", "members", "least", "ids"))):
                if found and found[-1] == path:
                    members[-1] += n
                    digests[-1].update(b"," + ids.encode())
                else:
                    found.append(path)
                    members.append(n)
                    least.append(smallest)
                    digests.append(hashlib.sha256(ids.encode()))
        if found:
            totals = np.array(members), np.array(least), [d.hexdigest() for d in digests]
            yield _range_nodes(found, *totals, before.get(here, -1), after.get(here, -1))

    found = stored(ordered.mapInArrow(nodes, _NODES), "prefix-tree")
    edge = found.where("node IS NOT NULL").groupBy("node").agg(
        F.max("upper").alias("upper"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256"),
    )
    edge = stored(edge, "prefix-tree")
    uppers = edge.select(F.col("node").alias("upper"), F.col("conv_id").alias("of_upper"))
    if sum(common.values()) + len(common) <= _FEW:
        uppers = F.broadcast(uppers)
    whole = found.where("node IS NULL").unionByName(edge)
    below = whole.where("upper IS NOT NULL").join(uppers, "upper").withColumn("parent_conv_id", F.col("of_upper"))
    every = whole.where("upper IS NULL").select(_COLUMNS).unionByName(below.select(_COLUMNS))
    return every.fillna({"ends_sha256": _NO_ENDS})
