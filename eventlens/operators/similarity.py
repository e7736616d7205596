"""Exact nearest neighbours of actor keys by cosine similarity, without comparing all pairs.

Each key's profile vector is scaled to unit length, so cosine similarity is
the dot product and ranks the same as Euclidean distance. Keys are placed in a
grid of cells of side ``h``; a key looks for neighbours only in its own and
the adjacent cells (3^d cells in d dimensions). Every key within distance
``h`` lies in those cells, so when a key has at least ``k`` candidates within
``h`` its top ``k`` are exact. Keys that are not yet resolved repeat the search
with a doubled ``h``; the last round uses a cell that spans the whole sphere,
so every key is resolved exactly, while the pairs compared in earlier rounds
stay local.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.actors import clean_actor_rows
from eventlens.workdir import ensure_checkpoint_dir

DIMENSIONS = 6
# Cell sides tried in turn; the last one (over 2, the sphere's diameter) resolves everything.
CELL_SIDES = (0.05, 0.1, 0.2, 0.4, 0.8, 2.01)


def key_vectors(events: DataFrame, min_rows: int = 20) -> DataFrame:
    """Archive-wide vector per (country, religionPrefix): four class shares, impact/10, tone/10."""
    rows = clean_actor_rows(events)
    n = F.count(F.lit(1))
    agg = rows.groupBy("country", "religionPrefix").agg(
        n.alias("rows"),
        *[(F.count_if(F.col("quadClass") == k) / n).alias(f"s{k}") for k in (1, 2, 3, 4)],
        (F.avg("goldstein") / 10).alias("g"),
        (F.avg("avgTone") / 10).alias("t"),
    )
    valid = agg.where((F.col("rows") >= min_rows) & ~F.isnan("g") & ~F.isnan("t"))
    vec = F.array("s1", "s2", "s3", "s4", "g", "t")
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))
    return valid.select("country", "religionPrefix", F.transform(vec, lambda x: x / norm).alias("u"))


def _cells(u, side: float):
    return F.transform(u, lambda x: F.floor(x / F.lit(side)).cast("int"))


_OFFSETS = [list(o) for o in itertools.product((-1, 0, 1), repeat=DIMENSIONS)]


def nearest_keys(vectors: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` other keys per key by cosine similarity, ties by neighbour country then prefix."""
    ensure_checkpoint_dir(vectors.sparkSession)
    points = vectors.checkpoint()
    total = points.count()
    want = min(k, total - 1)
    results = []
    pending = points.select("country", "religionPrefix", "u")
    offsets = F.array(*[F.array(*[F.lit(x) for x in o]) for o in _OFFSETS])
    for side in CELL_SIDES:
        if want <= 0:
            break
        last = side == CELL_SIDES[-1]
        data = points.select(
            F.col("country").alias("nCountry"), F.col("religionPrefix").alias("nPrefix"),
            F.col("u").alias("v"), _cells(F.col("u"), side).alias("cell"),
        )
        probes = pending.select(
            "country", "religionPrefix", "u",
            F.explode(F.transform(offsets, lambda o: F.zip_with(_cells(F.col("u"), side), o, lambda a, b: a + b))).alias("cell"),
        )
        pairs = probes.join(data, "cell").where(
            (F.col("country") != F.col("nCountry")) | (F.col("religionPrefix") != F.col("nPrefix"))
        )
        diff = F.zip_with("u", "v", lambda a, b: (a - b) * (a - b))
        dot = F.zip_with("u", "v", lambda a, b: a * b)
        pairs = pairs.select(
            "country", "religionPrefix", "nCountry", "nPrefix",
            F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x)).alias("dist"),
            F.aggregate(dot, F.lit(0.0), lambda acc, x: acc + x).alias("similarity"),
        )
        near = F.count_if(F.col("dist") <= F.lit(side * 0.99)).over(Window.partitionBy("country", "religionPrefix"))
        order = Window.partitionBy("country", "religionPrefix").orderBy(
            F.col("similarity").desc(), F.col("nCountry"), F.col("nPrefix")
        )
        scored = pairs.withColumn("near", near).withColumn("rank", F.row_number().over(order))
        done = scored if last else scored.where(F.col("near") >= want)
        resolved = done.where(F.col("rank") <= want).checkpoint()
        results.append(resolved)
        if last:
            break
        pending = pending.join(resolved.select("country", "religionPrefix").distinct(), ["country", "religionPrefix"], "left_anti").checkpoint()
        if pending.isEmpty():
            break
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out.select(
        "country", "religionPrefix", F.col("rank").cast("int"),
        F.col("nCountry").alias("neighbourCountry"), F.col("nPrefix").alias("neighbourPrefix"), "similarity",
    )


def key_similarity(events: DataFrame, k: int = 5) -> DataFrame:
    """For each actor key with enough rows, its ``k`` most similar keys by profile shape."""
    return nearest_keys(key_vectors(events), k)
