"""Quality rules learned per language and source from the documents themselves.

Every text gets a vector of transformed statistics. Within each language and
source, the minimum covariance determinant estimate describes the bulk of the
texts: centre and scatter of the three quarters of the rows that lie closest
together, found by repeated concentration steps. Texts far from the centre by
Mahalanobis distance are rejected, as are texts that fail a fixed base rule
(too short, or mostly repeated passages).

Small groups are judged with the rest of their language, and small languages
with each other. Null languages and sources are groups of their own. Null and
empty texts have no words and fail the base rule. All of it is made of column
expressions and aggregates. What is known of each group is sent to all tasks,
up to a checked size, so that a large group stays spread over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text_columns import SPACE, split_words
from eventlens.workdir import stored

LEAST_WORDS = 10
#: Percentage of words in repeated passages above which a text fails.
MOST_REPEATED = 20
PASSAGE = 5

#: Groups of fewer texts are judged together with others.
LEAST_GROUP = 200
#: Part of a group that the estimate rests on.
CORE = 0.75
#: Spread that each statistic may have in any group, as a tolerance: in clean
#: groups some statistics hardly vary.
TOLERANCE = {"word_length": 0.06, "symbols": 0.4, "repeated_lines": 0.9, "repeated_words": 0.9, "capitals": 0.4}
#: Squared distance of the farthest text kept. Clean texts have heavier tails than a normal distribution.
FARTHEST = 25.0
#: Median of the chi-squared distribution with as many degrees of freedom as there are statistics.
_MEDIAN = 4.3515
#: The logarithm of a group's volume falls by less than this once its estimate has settled.
_SETTLED = 1e-3
#: Groups, and bytes of their names, up to which tables of groups are sent to all tasks. A group takes some 300 bytes there.
_MOST_GROUPS, _MOST_BYTES = 100_000, 32 << 20

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")


def _covered(windows: Column) -> Column:
    """Positions inside windows that occur twice or more, where at least one does."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.transform(
        F.array(placed),
        lambda all_: F.filter(
            all_, lambda x, i: F.coalesce(F.get(all_, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(all_, i + 1)["h"] == x["h"], F.lit(False))
        ),
    )[0]
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    steps = F.transform(F.array(starts), lambda all_: F.transform(all_, lambda p, i: F.least(F.lit(PASSAGE), F.coalesce(F.get(all_, i + 1) - p, F.lit(PASSAGE)))))[0]
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def with_counts(documents: DataFrame) -> DataFrame:
    """(row, words, counts) of each document: the whole row as a struct, and what its text holds."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    rows = documents.select(
        F.struct("*").alias("row"), split_words(F.col("text"), SPACE).alias("words"),
        (F.length(text) - F.regexp_count(text, F.lit(f"[{SPACE}]"))).alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z!]")).alias("n_capitals"),
        lines.alias("lines"),
    )
    after = F.slice("words", PASSAGE, F.greatest(F.size("words") - PASSAGE + 1, F.lit(0)))
    hashed = F.transform(after, lambda w, i: F.xxhash64(*[F.get("words", i + k) for k in range(PASSAGE - 1)], w))
    rows = rows.withColumn("windows", hashed)
    counts = {
        "n_words": F.size("words"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _covered(F.col("windows"))).otherwise(0),
        "n_capitals": F.col("n_capitals"),
    }
    # Exploding an array of one computes the counts once, however often later columns use them.
    return rows.select("row", F.explode(F.array(F.struct(*[counts[c].cast("long").alias(c) for c in COUNTS]))).alias("counts"))


def base_failed(counts: Column) -> Column:
    return (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])


def _vector(counts: Column) -> list[Column]:
    """The transformed statistics, in the order of ``TOLERANCE``. The added constants steady short texts."""
    words = counts["n_words"] + 20
    return [
        F.log((counts["word_chars"] + 120) / words),
        F.log1p(100 * counts["n_symbols"] / (counts["word_chars"] + 120)),
        F.log1p(100 * counts["n_dup_lines"] / words),
        F.log1p(100 * counts["n_repeat_words"] / words),
        F.log1p(100 * counts["n_capitals"] / (counts["word_chars"] + 120)),
    ]


_STATISTICS = tuple(TOLERANCE)
_SIZE = len(_STATISTICS)


def _distance(x: list[Column]) -> Column:
    """Squared Mahalanobis distance from ``centre`` by the inverse Cholesky factor in ``factor``."""
    off = [x[i] - F.col("centre")[i] for i in range(_SIZE)]
    at = iter(range(_SIZE * _SIZE))
    total = F.lit(0.0)
    for i in range(_SIZE):
        total += F.pow(sum((F.col("factor")[next(at)] * off[j] for j in range(i + 1)), F.lit(0.0)), 2)
    return total


def _with_factor(moments: DataFrame) -> DataFrame:
    """Turn the scatter columns ``s_i_j`` into the inverse of their Cholesky factor, row by row."""
    for i in range(_SIZE):
        for j in range(i + 1):
            rest = F.col(f"s_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            moments = moments.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{j}_{j}"))
    for i in range(_SIZE):
        for j in range(i + 1):
            rest = F.lit(1.0) if i == j else -sum((F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            moments = moments.withColumn(f"w_{i}_{j}", rest / F.col(f"l_{i}_{i}"))
    factor = F.array(*[F.col(f"w_{i}_{j}") for i in range(_SIZE) for j in range(i + 1)])
    volume = sum((F.log(f"l_{i}_{i}") for i in range(_SIZE)), F.lit(0.0))
    return moments.select("group", "centre", factor.alias("factor"), volume.alias("volume"))


def _groups(rows: DataFrame) -> DataFrame:
    """The group that each (lang, source) is judged in."""
    sources = rows.groupBy("lang", "source").count()
    small = sources.where(F.col("count") < LEAST_GROUP).groupBy(F.col("lang").alias("of")).agg(F.sum("count").alias("rest"))
    large = F.col("count") >= LEAST_GROUP
    whole = F.when(large | (F.col("rest") >= LEAST_GROUP), F.struct("lang", F.when(large, F.col("source")).alias("source"), large.alias("own")))
    return sources.join(small, sources["lang"].eqNullSafe(small["of"]), "left").select("lang", "source", F.xxhash64(F.to_json(whole)).alias("group"))


def _to_all(table: DataFrame, few: bool) -> DataFrame:
    return F.broadcast(table) if few else table


def _short(sources: DataFrame) -> bool:
    """Whether a stored table with a row for each (lang, source) may be sent to all tasks."""
    rows, size = sources.agg(F.count("*"), F.sum(sum(F.coalesce(F.octet_length(c), F.lit(0)) for c in ("lang", "source")))).first()
    return rows <= _MOST_GROUPS and (size or 0) <= _MOST_BYTES


def estimate(counted: DataFrame) -> DataFrame:
    """Centre and scatter for each (lang, source) in ``counted`` (lang, source, counts).

    Each group takes concentration steps until its own estimate has settled,
    whatever other groups there are.
    """
    rows = counted.where(~base_failed(F.col("counts"))).select("lang", "source", *[v.alias(f"x{i}") for i, v in enumerate(_vector(F.col("counts")))])
    groups = stored(_groups(rows), "quality-rules")
    few = _short(groups)
    same = rows["lang"].eqNullSafe(groups["lang"]) & rows["source"].eqNullSafe(groups["source"])
    x = [F.col(f"x{i}") for i in range(_SIZE)]
    rows = stored(rows.join(_to_all(groups, few), same).select("group", *x), "quality-rules")

    medians = rows.groupBy("group").agg(F.array(*[F.percentile_approx(v, 0.5, 1000) for v in x]).alias("centre"))
    scale = F.array(*[F.lit(1 / TOLERANCE[s] if i == j else 0.0) for i, s in enumerate(_STATISTICS) for j in range(i + 1)])
    moving, fitted = medians.select("group", "centre", scale.alias("factor"), F.lit(float("inf")).alias("volume")), None
    while fitted is None or not moving.isEmpty():
        placed = rows.join(_to_all(moving, few), "group").select("group", *x, _distance(x).alias("d"))
        cuts = placed.groupBy("group").agg(F.percentile_approx("d", CORE, 1000).alias("cut"))
        core = placed.join(_to_all(cuts, few), "group").where("d <= cut")
        scatter = [
            (F.covar_pop(x[i], x[j]) + (TOLERANCE[s] ** 2 if i == j else 0.0)).alias(f"s_{i}_{j}") for i, s in enumerate(_STATISTICS) for j in range(i + 1)
        ]
        new = _with_factor(core.groupBy("group").agg(F.array(*map(F.avg, x)).alias("centre"), *scatter))
        before = moving.select("group", F.col("volume").alias("before"))
        new = stored(new.join(_to_all(before, few), "group").withColumn("settled", F.col("before") - F.col("volume") < _SETTLED).drop("before"), "quality-rules")
        settled, moving = new.where("settled").drop("settled"), new.where("NOT settled").drop("settled")
        fitted = settled if fitted is None else fitted.union(settled)
    # The core spreads less than its group does: distances are scaled to the median they should have.
    fitted = stored(fitted, "quality-rules")
    spread = rows.join(_to_all(fitted, few), "group").groupBy("group").agg(F.greatest(F.percentile_approx(_distance(x), 0.5, 1000) / _MEDIAN, F.lit(1.0)).alias("spread"))
    return stored(groups.join(fitted, "group").join(spread, "group").select("lang", "source", "centre", "factor", "spread"), "quality-rules")


def judge(counted: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to ``counted`` (lang, source, counts and more)."""
    of = estimates.withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    joined = counted.join(_to_all(of, _short(estimates)), counted["lang"].eqNullSafe(of["of_lang"]) & counted["source"].eqNullSafe(of["of_source"]), "left")
    failed, distance = base_failed(F.col("counts")), _distance(_vector(F.col("counts"))) / F.col("spread")
    judged = joined.select(*counted.columns, failed.alias("base_failed"), distance.alias("distance"))
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= FARTHEST, F.lit(True)))


def _counted(documents: DataFrame) -> DataFrame:
    return with_counts(documents).select("row", F.col("row.lang").alias("lang"), F.col("row.source").alias("source"), "counts")


def verdicts(documents: DataFrame) -> DataFrame:
    """(doc_id, counts, base_failed, distance, kept) of every document (doc_id, text, lang, source)."""
    counted = stored(_counted(documents.select("doc_id", "text", "lang", "source")).select(F.col("row.doc_id").alias("doc_id"), "lang", "source", "counts"), "quality-rules")
    return judge(counted, estimate(counted)).drop("lang", "source")


def kept_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    counted = _counted(documents)
    numbers = stored(counted.select("lang", "source", "counts"), "quality-rules")
    return judge(counted, estimate(numbers)).where("kept").select("row.*")
