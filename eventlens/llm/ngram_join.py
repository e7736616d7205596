"""Groups of near-duplicate texts: an exact Jaccard join on word n-grams.

Documents are rows and n-grams columns of a sparse incidence matrix; products
of two rows count the n-grams that both have. Equal rows collapse first. The
columns are dealt into blocks, more of them than linked rows of about that size
can differ in columns, so linked rows are equal in one block at least, and meet
there. A block holds several n-grams of a row: texts that merely share passages
are seldom equal in one, however large the corpus is. Overlap counts are
accumulated by a product of the incidence rows that met, and pairs below the
bound that their sizes imply are discarded, most of them by a product of
profiles: rows folded to a few dozen columns, which never count too little.

Every row is first multiplied with one row that it met, the smallest. Most
copies are connected after that. Among rows that met the same one but are in
different groups, whole tiles of the matrix are multiplied, which yields only
links that connect groups. No connection is lost, and no group of copies is expanded into its pairs.

A text with fewer words than an n-gram has one n-gram, its whole sequence. A
text without words is linked with nothing. Null counts as empty. Ids must name
one text each; rows may repeat.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text_columns import SPACE, ascii_lower, split_words
from eventlens.operators.graph import connected_components
from eventlens.workdir import stored

#: N-grams whose blocks are summed at once.
BATCH_NGRAMS = 1 << 20

#: Documents up to this number are picked from the corpus by a broadcast, more by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Rows on each side of a tile, and n-grams that are multiplied at once.
TILE_ROWS, STRIP_NGRAMS = 500, 4096


def ngrams(text: Column, n: int) -> Column:
    """Distinct n-grams of words of ``text`` as 64-bit hashes; A-Z count as lower case."""
    found = split_words(ascii_lower(text), SPACE)
    grams = F.transform(
        F.array(found),
        lambda w: F.when(
            F.size(w) >= n,
            F.transform(F.slice(w, 1, F.size(w) - n + 1), lambda first, i: F.xxhash64(first, *[F.get(w, i + k) for k in range(1, n)])),
        ).when(F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " "), F.lit(n)))).otherwise(F.array().cast("array<bigint>")),
    )[0]
    return F.array_distinct(grams)


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit values."""
    x = values + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def set_key(grams: np.ndarray) -> int:
    """A 64-bit hash of a set of n-grams."""
    return int(_mixed(grams.view(np.uint64), 5).sum(dtype=np.uint64).view(np.int64))


def size_classes(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least set size of each class, and for sets up to that class: the most n-grams in which linked ones differ, and blocks.

    Linked sets are in the same class or in neighbouring ones. There are more
    blocks than differences, with some to spare for those that stay empty.
    """
    least = [1]
    while least[-1] < 1 << 40:
        least.append(100 * least[-1] // percent + 1)
    differ = np.array([2 * (following - 1) * (100 - percent) // (100 + percent) for following in least[1:]])
    sizes = np.array(least[:-1])
    return sizes, differ, differ + 1 + np.ceil(2 * (differ + 1) * np.exp(-sizes / (differ + 1))).astype(np.int64)


def meeting_keys(rows: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) so that any two different ``rows``, sets of n-grams, that link have a key in common.

    A key stands for the n-grams of one block. Each row takes part in its own
    size class and in the next, as the smaller side. Where so many blocks of a
    row are empty that the equal ones may all be, its first n-grams in a fixed
    order are keys too, as many as it takes for linked rows to share one.
    """
    least, differ, n_blocks = size_classes(percent)
    sizes = np.array([len(r) for r in rows], np.int64)
    own = np.searchsorted(least, sizes, "right") - 1
    grams = np.concatenate([np.zeros(0, np.int64), *rows]).view(np.uint64)
    of, value, place = np.repeat(np.arange(len(rows)), sizes), _mixed(grams, 5), _mixed(grams, 6)
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for level in (own, own + 1):
        blocks = n_blocks[level]
        start = np.cumsum(blocks) - blocks
        at = start[of] + (place % blocks[of].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(blocks.sum(), np.uint64)
        np.add.at(sums, at, value)
        row = np.repeat(np.arange(len(rows)), blocks)
        held = np.bincount(at, minlength=len(sums)) > 0
        label = _mixed((np.arange(len(sums)) - start[row]).astype(np.uint64), 7) + _mixed(level.astype(np.uint64), 8)[row]
        used = held & (differ[level] > 0)[row]
        found.append((row[used], _mixed(sums + label, 9)[used]))
        equal = blocks - differ[level]
        for i in np.flatnonzero((differ[level] > 0) & (np.bincount(row[~held], minlength=len(rows)) >= equal)):
            first = np.sort(place[of == i])[: sizes[i] + percent * -sizes[i] // 100 + 1]
            found.append((np.full(len(first), i), _mixed(first + np.uint64(level[i]), 10)))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]).view(np.int64)


def profile(grams: np.ndarray) -> bytes:
    """How many n-grams of a set fall into each of some even places: two to four on average, so that a byte holds them."""
    width = 1 << ((len(grams) - 1) // 4).bit_length() if len(grams) else 1
    return np.bincount(grams & (width - 1), minlength=width).astype(np.uint8).tobytes()


def possible_links(left: Sequence[bytes], right: Sequence[bytes], percent: int) -> np.ndarray:
    """Which sets of ``left`` and ``right`` may link, judged by their profiles: a matrix without false negatives."""
    found = np.zeros((len(left), len(right)), bool)
    widths = [np.array([len(p) for p in side]) for side in (left, right)]
    for wl in np.unique(widths[0]):
        for wr in np.unique(widths[1]):
            width, at = min(wl, wr), [np.flatnonzero(widths[0] == wl), np.flatnonzero(widths[1] == wr)]
            a, b = [
                np.frombuffer(b"".join(side[i] for i in rows), np.uint8).reshape(len(rows), -1, width).sum(axis=1, dtype=np.int32)
                for side, rows in zip((left, right), at)
            ]
            sizes = b.sum(axis=1)
            for i, row in zip(at[0], a):
                size = row.sum()
                near = 100 * np.minimum(size, sizes) >= percent * np.maximum(size, sizes)
                total = size + sizes[near]
                shared = (total - np.abs(b[near] - row).sum(axis=1)) // 2
                found[i, at[1][near]] = 100 * shared >= percent * (total - shared)
    return found


def overlap_counts(left: pd.Series, right: pd.Series) -> np.ndarray:
    """Row by row, how many n-grams two incidence rows have in common."""
    return np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(left, right)], np.int64)


def _possible(pairs: DataFrame, owners: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) that may link by their profiles."""

    @F.pandas_udf("boolean")
    def possible(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([bool(possible_links([a], [b], percent)[0, 0]) for a, b in zip(left, right)], dtype=bool)

    profiles = owners.select("set", "profile")
    both = pairs.join(profiles.withColumnsRenamed({"set": "a", "profile": "pa"}), "a").join(profiles.withColumnsRenamed({"set": "b", "profile": "pb"}), "b")
    return both.where(possible("pa", "pb")).select("a", "b")


def _linked(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of sets whose overlap reaches the bound of their sizes."""

    @F.pandas_udf("long")
    def product(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(overlap_counts(left, right))

    full = pairs.join(rows.withColumnsRenamed({"set": "a", "grams": "ga"}), "a").join(rows.withColumnsRenamed({"set": "b", "grams": "gb"}), "b")
    counted = full.select("a", "b", (F.size("ga") + F.size("gb")).alias("total"), product("ga", "gb").alias("shared"))
    return counted.where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


def _stars(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of the smallest set that has a key with all sets that have it, itself included, if there are others."""
    members = members.repartition("key")  # one shuffle serves the aggregate and the join
    shared = members.groupBy("key").agg(F.min("set").alias("a"), F.max("set").alias("most")).where("a < most")
    return members.join(shared, "key").select("a", F.col("set").alias("b")).distinct()


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Entries (row, column) of a matrix of links that connect all that its links connect: fewer than rows and columns."""
    found, waiting = [], [linked.any(axis=1), linked.any(axis=0)]
    while waiting[0].any():
        side, reached = 0, np.flatnonzero(waiting[0])[:1]
        waiting[0][reached] = False
        while len(reached):
            links = linked[reached] if side == 0 else linked[:, reached].T
            new = np.flatnonzero(links.any(axis=0) & waiting[1 - side])
            origin = reached[links[:, new].argmax(axis=0)]
            found += zip(*((origin, new) if side == 0 else (new, origin)))
            waiting[1 - side][new] = False
            side, reached = 1 - side, new
    return found


def linked_across(tile: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links (a, b) between groups on the two sides of a tile, as few as connect all that are linked.

    The overlap counts are the product of two incidence matrices, accumulated
    over strips of the n-grams that both sides have.
    """
    sides = [tile[tile["side"] == side].reset_index(drop=True) for side in (0, 1)]
    if not all(map(len, sides)):
        return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
    sizes = [side["grams"].map(len).to_numpy() for side in sides]
    flat = [np.concatenate(side["grams"].to_list()) for side in sides]
    owner = [np.repeat(np.arange(len(n)), n) for n in sizes]
    common = np.intersect1d(*flat)
    shared = np.zeros((len(sizes[0]), len(sizes[1])), np.float32)
    places = [np.minimum(np.searchsorted(common, f), max(0, len(common) - 1)) for f in flat] if len(common) else []
    held = [common[p] == f for p, f in zip(places, flat)]
    for strip in range(0, len(common), STRIP_NGRAMS):
        width, parts = min(STRIP_NGRAMS, len(common) - strip), []
        for p, h, o, n in zip(places, held, owner, sizes):
            inside = h & (p >= strip) & (p < strip + width)
            part = np.zeros((len(n), width), np.float32)
            part[o[inside], p[inside] - strip] = 1
            parts.append(part)
        shared += parts[0] @ parts[1].T
    total = sizes[0][:, None] + sizes[1][None, :]
    labels = [side["label"].to_numpy() for side in sides]
    linked = (100 * shared >= percent * (total - shared)) & (labels[0][:, None] != labels[1][None, :])
    links = np.array(spanning_links(linked), np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": sides[0]["set"].to_numpy()[links[:, 0]], "b": sides[1]["set"].to_numpy()[links[:, 1]]})


def possible_across(sides: np.ndarray, labels: np.ndarray, profiles: np.ndarray, percent: int) -> np.ndarray:
    """Which rows of a tile may link with a row of the other side and another group."""
    at = [np.flatnonzero(sides == side) for side in (0, 1)]
    found = labels[at[0]][:, None] != labels[at[1]][None, :]
    if found.any():
        found &= possible_links(profiles[at[0]], profiles[at[1]], percent)
    keep = np.zeros(len(sides), bool)
    keep[at[0]], keep[at[1]] = found.any(axis=1), found.any(axis=0)
    return keep


def _tiles_across(met: DataFrame, done: DataFrame, owners: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Tiles (a, out, all) of sets (set, side, label) that met the same set ``a`` and may link across groups.

    Sets outside the group of ``a`` are compared with all that met it, in tiles of bounded size.
    Where only one set met ``a`` and the pair is ``done`` (a, b) already, nothing is left to do.
    """
    placed = met.join(groups.withColumnRenamed("node", "b"), "b").join(groups.withColumnsRenamed({"node": "a", "label": "home"}), "a")
    placed = placed.join(done.withColumn("done", F.lit(1)), ["a", "b"], "left")
    outside = F.col("label") != F.col("home")
    tiles = placed.groupBy("a").agg(F.ceil(F.count("*") / TILE_ROWS).alias("all"), F.ceil(F.count(F.when(outside, 1)) / TILE_ROWS).alias("out"), F.count("*").alias("n"), F.count("done").alias("n_done"))
    placed = placed.join(tiles.where("out > 0 and not (n = 2 and n_done = 1)"), "a")

    def dealt(side: int, own: str, other: str) -> DataFrame:
        place, copies = F.pmod(F.xxhash64("b"), F.col(own)), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        dealt_ = (placed.where(outside) if side == 0 else placed).select("a", F.col("b").alias("set"), "label", F.lit(side).alias("side"), place.alias(own), copies.alias(other))
        return dealt_.select("a", "set", "label", "side", "out", "all")

    @F.pandas_udf("array<boolean>")
    def possible(sides: pd.Series, labels: pd.Series, profiles: pd.Series) -> pd.Series:
        return pd.Series([possible_across(*tile, percent) for tile in zip(sides, labels, profiles)], dtype=object)

    rows = dealt(0, "out", "all").union(dealt(1, "all", "out")).join(owners.select("set", "profile"), "set")
    columns = ("set", "side", "label", "profile")
    whole = rows.groupBy("a", "out", "all").agg(*[F.collect_list(c).alias(c) for c in columns])
    kept = whole.withColumn("keep", possible("side", "label", "profile")).select("a", "out", "all", F.explode(F.arrays_zip("keep", "set", "side", "label")).alias("row"))
    return kept.where("row.keep").select("a", "out", "all", "row.set", "row.side", "row.label")


def near_duplicates(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """(doc_id, n_grams, component_id) of every document (doc_id, text).

    Texts link when they share at least ``percent`` of all their n-grams; a
    component is named by the smallest id that links lead to.
    """

    @F.pandas_udf("set long, profile binary")
    def folded(grams: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"set": grams.map(set_key), "profile": grams.map(profile)})

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            distinct = {set_key(g): g for g in batch["grams"] if len(g)}
            names, rows = np.fromiter(distinct, np.int64, len(distinct)), list(distinct.values())
            part = np.cumsum([len(r) for r in rows]) // BATCH_NGRAMS
            for p in np.unique(part):
                first, end = np.searchsorted(part, [p, p + 1])
                owner, key = meeting_keys(rows[first:end], percent)
                yield pd.DataFrame({"set": names[first:end][owner], "key": key})

    def rows_of(found: DataFrame) -> DataFrame:
        """The incidence rows (set, grams) of the sets ``found`` (set), from one text of each."""
        wanted = stored(found.distinct().join(owners.select("set", "doc_id"), "set"), "ngram-join")
        few = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
        return stored(documents.select("doc_id", "text").join(few, "doc_id").select("set", ngrams(F.col("text"), n).alias("grams")), "ngram-join")

    grams = documents.select("doc_id", ngrams(F.col("text"), n).alias("grams"))
    sets = stored(grams.select("doc_id", F.size("grams").alias("n_grams"), folded("grams").alias("f")).select("doc_id", "n_grams", "f.*"), "ngram-join")
    owners = stored(sets.where("n_grams > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("profile").alias("profile")), "ngram-join")

    # The n-grams are made anew here: stored, they would take more room than the texts.
    met = stored(_stars(grams.select("grams").mapInPandas(members, "set long, key long")), "ngram-join")
    nodes = met.select(F.col("b").alias("node")).distinct()

    nearest = met.where("a != b").groupBy("b").agg(F.min("a").alias("a"))
    pairs = stored(_possible(nearest, owners, percent), "ngram-join")
    links = stored(_linked(pairs, rows_of(pairs.select(F.explode(F.array("a", "b")).alias("set"))), percent), "ngram-join")
    groups = stored(connected_components(nodes, links), "ngram-join")
    tiles = stored(_tiles_across(met, nearest, owners, groups, percent), "ngram-join")
    cells = tiles.join(rows_of(tiles.select("set")), "set")
    more = cells.groupBy("a", "out", "all").applyInPandas(lambda tile: linked_across(tile, percent), "a long, b long")
    groups = connected_components(nodes, links.union(more))

    named = groups.withColumnRenamed("node", "set").join(owners.select("set", "doc_id"), "set")
    names = named.join(named.groupBy("label").agg(F.min("doc_id").alias("component_id")), "label").select("set", "component_id")
    copies = owners.select("set", "doc_id").join(names, "set", "left").select("set", F.coalesce("component_id", "doc_id").alias("component_id"))
    found = sets.drop("profile").join(copies, "set", "left")
    component = F.when(F.col("n_grams") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_grams", component.alias("component_id"))
