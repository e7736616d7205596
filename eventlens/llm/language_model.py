"""Scores texts by a word bigram model with deleted interpolation.

The probability of a word mixes the maximum-likelihood estimate of its bigram
with that of the word alone (smoothed, so that unknown words count):

    p(w | h) = weight * c(h w) / c(h) + (1 - weight) * (c(w) + 0.1) / (N + 0.1 (V + 1))

There is one weight for each range of context frequencies c(h), in powers of
two. Expectation-maximisation fits the weights on held-out counts: every
training token is predicted from the counts without itself.

Documents are dealt into packs of similar size. Each pack counts its distinct
n-grams and asks for their totals, which are summed by ranges of n-gram hashes
and sent back; a frequent n-gram is one entry per pack, so no range runs hot.
A pack sends nothing to ranges of which it has no n-gram, so that there are
never more messages than n-grams, however many packs and ranges there are.
All packs of training documents count. Null and empty texts consist of their
end only. N-grams are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.workdir import stored

SMOOTHING = 0.1
#: Characters of text in one pack: bounds the memory of a task.
PACK_CHARS = 20_000_000

#: Hash of the mark that ends a text; it is also the context of the first word.
_END = np.uint64(0x9E3779B97F4A7C15)
_RANGES = 48
_STEPS_PER_OCTAVE, _BINS = 8, 1024
#: Ratios, which are below 1, travel as the nearest of 256 steps per octave below it; 0 stands for none.
_FINE = 256
_RATIOS = np.where(np.arange(1 << 16) > 0, 2.0 ** ((np.arange(1 << 16) - 65_535) / _FINE), 0.0)
_UNSEEN = _BINS - 1
_ROUNDS = 200


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text followed by its end, and the tokens per text."""
    joined = pa.concat_arrays(texts.cast(pa.large_string()).chunks) if texts.num_chunks else pa.array([], pa.large_string())
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(joined, "")))
    words = lists.flatten().dictionary_encode()
    names = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
    codes = words.indices.to_numpy(zero_copy_only=False)
    filled = (names != "")[codes] if len(names) else np.zeros(0, bool)
    owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    lengths = np.bincount(owner[filled], minlength=len(lists)) + 1
    tokens = np.full(lengths.sum(), _END, np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[np.cumsum(lengths) - 1] = False
    tokens[inner] = hashes[codes[filled]]
    return tokens, lengths


def _bigrams(tokens: np.ndarray) -> np.ndarray:
    before = np.concatenate([[_END], tokens[:-1]])
    mixed = before * np.uint64(0xBF58476D1CE4E5B9) + tokens
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)


def _planes(values: np.ndarray) -> bytes:
    """``values`` as all their lowest bytes, then all their second ones and so on: small values then compress to little."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _values(planes: pa.BinaryScalar, kind: type) -> np.ndarray:
    """What :func:`_planes` was given."""
    bytes_ = np.frombuffer(planes.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(bytes_.T).view(kind).ravel()


def _split(keys: np.ndarray, parts: int) -> np.ndarray:
    """Bounds of ``parts`` even ranges of hashes within sorted ``keys``."""
    width = 2**64 // parts + 1
    return np.searchsorted(keys, np.array([i * width for i in range(parts)] + [2**64 - 1], np.uint64), side="left")[:-1].tolist() + [len(keys)]


def _requests(parts: int):
    """What a pack asks: its distinct words and bigrams, with their counts, by range."""

    def ask(key: tuple, pack: pa.Table) -> pa.Table:
        tokens, _ = _tokens(pack["text"])
        rows = []
        for order, grams in enumerate((tokens, _bigrams(tokens))):
            keys, counts = np.unique(grams, return_counts=True)
            bounds = _split(keys, parts)
            for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                if a < b:
                    rows.append((key[0].as_py(), order * parts + i, _planes(np.diff(keys[a:b], prepend=np.uint64(0))), _planes(counts[a:b].astype(np.uint32))))
        return pa.table(dict(zip(("pack", "part", "keys", "counts"), map(list, zip(*rows)))), schema=_REQUEST)

    return ask


_REQUEST = pa.schema([("pack", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
_REPLY = pa.schema([("pack", pa.int64()), ("part", pa.int64()), ("totals", pa.binary()), ("new_words", pa.int64())])


def _answer(parts: int):
    """Totals over the training packs of all n-grams of one range, for each pack that asked."""

    def add_up(key: tuple, asked: pa.Table) -> pa.Table:
        part, packs = key[0].as_py(), asked["pack"].to_pylist()
        keys = [np.cumsum(_values(k, np.uint64), dtype=np.uint64) for k in asked["keys"]]
        training = [i for i, pack in enumerate(packs) if pack >= 0]
        known, totals = np.zeros(1, np.uint64), np.zeros(1, np.int64)
        if training:
            every = np.concatenate([keys[i] for i in training])
            counts = np.concatenate([_values(asked["counts"][i], np.uint32) for i in training])
            order = np.argsort(every)
            every = every[order]
            starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
            known, totals = every[starts], np.add.reduceat(counts[order].astype(np.int64), starts)
        replies = []
        for wanted in keys:
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            replies.append(_planes(np.where(known[at] == wanted, totals[at], 0)))
        # The number of distinct words travels with one of the replies.
        new = [len(known) if training and part < parts and i == training[0] else 0 for i in range(len(packs))]
        return pa.table({"pack": packs, "part": [part] * len(packs), "totals": replies, "new_words": new}, schema=_REPLY)

    return add_up


def _range(context: np.ndarray) -> np.ndarray:
    """The frequency range of a context count; 0 for unseen ones."""
    return np.minimum(np.frexp(context.astype(float))[1], _RANGES - 1)


_PARTS = pa.schema([
    ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("log_counts", pa.float64()), ("contexts", pa.binary()),
    ("ratios", pa.binary()), ("new_words", pa.int64()), ("held", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
])


def _evidence(key: tuple, pack: pa.Table, replies: pa.Table) -> pa.Table:
    """For each document the counts that its probability needs, and for the pack its held-out counts.

    A ratio is c(h w) / (c(h) (c(w) + 0.1)), which misses only a factor that is known in the end.
    """
    if not len(pack):
        return _PARTS.empty_table()
    tokens, lengths = _tokens(pack["text"])
    order = np.argsort(replies["part"].to_numpy())
    totals = np.concatenate([_values(replies["totals"][int(i)], np.int64) for i in order])
    words, at = np.unique(tokens, return_inverse=True)
    word = totals[: len(words)][at]
    pairs, at = np.unique(_bigrams(tokens), return_inverse=True)
    pair = totals[len(words) :][at]
    end = totals[np.searchsorted(words, _END)]
    context = np.concatenate([[end], word[:-1]])
    ends = np.cumsum(lengths)
    starts = ends - lengths
    ranges = _range(context)
    octaves = np.log2(np.maximum(pair, 1) / np.maximum(context, 1) / (word + SMOOTHING))
    ratio = np.where(pair > 0, np.clip(np.rint(65_535 + _FINE * octaves), 1, 65_535), 0).astype(np.uint16)

    held, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if key[0].as_py() >= 0:
        left = (pair - 1) / np.maximum(context - 1, 1) / (word - 1 + SMOOTHING)
        steps = np.floor(_STEPS_PER_OCTAVE * np.log2(left, out=np.full(len(left), -np.inf), where=left > 0))
        bins = np.where(left > 0, np.clip(steps + _BINS - 64, 0, _UNSEEN - 1), _UNSEEN).astype(np.int64)
        held, times = np.unique(_range(context - 1) * _BINS + bins, return_counts=True)
    spans = list(zip(starts.tolist(), ends.tolist()))
    first = [[]] * (len(spans) - 1)
    return pa.table({
        "doc_id": pack["doc_id"].cast(pa.int64()), "n_tokens": lengths, "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
        "log_counts": np.add.reduceat(np.log10(word + SMOOTHING), starts),
        "contexts": [ranges[a:b].astype(np.uint8).tobytes() for a, b in spans], "ratios": [ratio[a:b].tobytes() for a, b in spans],
        "new_words": [pc.sum(replies["new_words"]).as_py()] + [0] * (len(spans) - 1),
        "held": [held.tolist(), *first], "times": [times.tolist(), *first],
    }, schema=_PARTS)


def mixture_weights(held: np.ndarray, times: np.ndarray, scale: float) -> np.ndarray:
    """The bigram's weight in each range of context frequencies, by expectation-maximisation."""
    weights = np.zeros(_RANGES)
    ranges, bins = np.divmod(held, _BINS)
    ratios = np.where(bins == _UNSEEN, 0.0, scale * 2 ** ((bins + 0.5 - (_BINS - 64)) / _STEPS_PER_OCTAVE))
    for i in np.unique(ranges[ranges > 0]):
        ratio, n, weight = ratios[ranges == i], times[ranges == i], 0.5
        for _ in range(_ROUNDS):
            weight = float((n * weight * ratio / (weight * ratio + 1 - weight)).sum() / n.sum())
            weight = min(weight, 0.999)
        weights[i] = weight
    return weights


def scores(documents: DataFrame, training: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every document (doc_id, text).

    ``training`` says which documents the model learns from. ``base_score`` is
    the log10 probability by single words, ``score`` by the whole model.
    """
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    packs = 1 + chars // PACK_CHARS
    number = F.pmod(F.xxhash64("doc_id", "text"), F.lit(packs))
    dealt = documents.select("doc_id", "text", F.when(training, number).otherwise(-1 - number).alias("pack"))
    ranges = 1 + packs // 2
    asked = dealt.groupBy("pack").applyInArrow(_requests(ranges), "pack long, part long, keys binary, counts binary")
    told = asked.groupBy("part").applyInArrow(_answer(ranges), "pack long, part long, totals binary, new_words long")
    columns = "doc_id long, n_tokens long, n_known long, log_counts double, contexts binary, ratios binary, new_words long, held array<long>, times array<long>"
    parts = stored(dealt.groupBy("pack").cogroup(told.groupBy("pack")).applyInArrow(_evidence, columns), "language-model")

    learned = parts.where(F.size("held") > 0)
    distinct = parts.agg(F.sum("new_words")).first()[0] or 0
    counts = learned.select(F.explode(F.arrays_zip("held", "times")).alias("x")).groupBy("x.held").agg(F.sum("x.times").alias("times")).toPandas()
    total = int(counts["times"].sum())
    scale = total + SMOOTHING * (distinct + 1)
    weights = mixture_weights(counts["held"].to_numpy(np.int64), counts["times"].to_numpy(np.int64), scale)

    @F.pandas_udf("double")
    def gain(contexts: pd.Series, ratios: pd.Series) -> pd.Series:
        """How much the bigrams add to the log10 probability of the single words."""

        def each() -> Iterator[float]:
            for c, r in zip(contexts, ratios):
                weight = weights[np.frombuffer(c, np.uint8)]
                yield float(np.log10(1 - weight + weight * scale * _RATIOS[np.frombuffer(r, np.uint16)]).sum())

        return pd.Series(list(each()), dtype=float)

    base = F.col("log_counts") - F.col("n_tokens") * F.lit(float(np.log10(scale)))
    return parts.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (base + gain("contexts", "ratios")).alias("score")
    )
