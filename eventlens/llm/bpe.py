"""Byte-pair encoding of whole texts with a published word-end vocabulary.

The vocabulary comes from a ``tokenizers`` JSON file: NFC, one space for white
space, lower case, a split into letters, single digits and symbols, UTF-8 bytes
written as printable characters, and merges whose last part carries ``</w>``.
A word is merged in a contiguous array of part boundaries and the ranks of
neighbouring pairs: find the least rank, delete that boundary, refresh the two
ranks beside it. Words too long for repeated scans use a heap, with equal results.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORD_END = "</w>"
#: Words of more symbols than this are merged with a heap instead of repeated scans.
SCAN_SYMBOLS = 200
#: Distinct words whose encoding one worker remembers before it starts afresh.
REMEMBERED = 100_000

#: Unicode's White_Space characters.
_SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_SPLIT_SPACE = regex.compile(f"[{_SPACE}]+")
#: Characters that ``str.split`` takes for white space and Unicode does not.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
#: The vocabulary's own split pattern.
_WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}]+|[\p{{N}}]|[^{_SPACE}\p{{L}}\p{{N}}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    symbols = {b: chr(b) for b in plain}
    spare = (chr(0x100 + i) for i in range(256))
    return [symbols.get(b) or next(spare) for b in range(256)]


class WordBpe:
    """Encoder and decoder of one vocabulary file's content."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_of = {str(i): t for t, i in [*vocab.items(), *self.added.items()]}
        self._added = regex.compile("|".join(map(regex.escape, self.added))) if self.added else None
        self._inner = [vocab[c] for c in byte_symbols()]
        self._last = [vocab[c + WORD_END] for c in byte_symbols()]
        #: A pair of ids is looked up as one number.
        self._width = len(vocab)
        self._ranks = {vocab[a] * self._width + vocab[b]: rank for rank, (a, b) in enumerate(merges)}
        self._merged = [vocab[a + b] for a, b in merges]
        self._words: dict[str, str] = {}
        self._pieces: dict[str, str] = {}

    def merge(self, parts: list[int]) -> list[int]:
        """The token ids of one word given as the ids of its bytes."""
        if len(parts) > SCAN_SYMBOLS:
            return self._merge_long(parts)
        rank, merged, width, none = self._ranks.get, self._merged, self._width, len(self._merged)
        ranks = [rank(a * width + b, none) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < none:
            i = ranks.index(least)
            parts[i] = joined = merged[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] * width + joined, none)
            if i < len(ranks):
                ranks[i] = rank(joined * width + parts[i + 1], none)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        gone, n = -1, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int]] = []

        def rank(i: int) -> int | None:
            return self._ranks.get(parts[i] * self._width + parts[after[i]]) if i >= 0 and parts[i] != gone and after[i] < n else None

        def offer(i: int) -> None:
            if (r := rank(i)) is not None:
                heapq.heappush(heap, (r, i))

        for i in range(n - 1):
            offer(i)
        while heap:
            least, i = heapq.heappop(heap)
            if rank(i) != least:
                continue
            j = after[i]
            parts[i], parts[j], after[i] = self._merged[least], gone, after[j]
            if after[i] < n:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p != gone]

    def _word(self, word: str) -> str:
        if len(self._words) >= REMEMBERED:
            self._words.clear()
        data, inner = word.encode("utf-8", "replace"), self._inner
        ids = self.merge([*[inner[b] for b in data[:-1]], self._last[data[-1]]])
        found = self._words[word] = " ".join(map(str, ids))
        return found

    def _piece(self, piece: str) -> str:
        """Ids, joined by spaces, of a lower-case stretch without white space."""
        if len(self._pieces) >= REMEMBERED:
            self._pieces.clear()
        known = self._words.get
        found = self._pieces[piece] = " ".join([known(w) or self._word(w) for w in _WORDS.findall(piece)])
        return found

    def _plain(self, text: str) -> Iterator[str]:
        # A capital sigma becomes the same letter in every position, unlike in str.lower.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        pieces = _SPLIT_SPACE.split(text) if _SEPARATORS.search(text) else text.split()
        known = self._pieces.get
        for piece in pieces:
            if piece:
                yield known(piece) or self._piece(piece)

    def encode(self, text: str | None) -> str:
        """Decimal token ids joined by one space."""
        if not text:
            return ""
        if not self._added or "<|" not in text:
            return " ".join(self._plain(text))
        ids, at = [], 0
        for found in self._added.finditer(text):
            ids += [*self._plain(text[at : found.start()]), str(self.added[found.group()])]
            at = found.end()
        return " ".join([*ids, *self._plain(text[at:])])

    def decode(self, ids: str) -> str:
        """The tokens of ids joined by one space, as the vocabulary defines no decoder."""
        return " ".join(map(self.token_of.__getitem__, ids.split(" "))) if ids else ""


_MODELS: dict[int, WordBpe] = {}


def _model(shared) -> WordBpe:
    """This worker's encoder of a broadcast vocabulary."""
    key = hash(shared.value)
    if key not in _MODELS:
        _MODELS[key] = WordBpe(shared.value)
    return _MODELS[key]


def _share(spark: SparkSession, vocabulary: str | None):
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def token_ids(spark: SparkSession, text: Column, vocabulary: str | None = None) -> Column:
    """Array of token ids of ``text``; ``vocabulary`` is a file the session's driver can read."""
    shared = _share(spark, vocabulary)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        bpe = _model(shared)
        return texts.map(lambda t: np.array(bpe.encode(t).split(), dtype=np.int32))

    return encode(text)


def text_of_ids(spark: SparkSession, ids: Column, vocabulary: str | None = None) -> Column:
    """The decoded text of an array of token ids; null decodes to an empty text."""
    shared = _share(spark, vocabulary)

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        bpe = _model(shared)
        return rows.map(lambda r: "" if r is None else bpe.decode(" ".join(map(str, r))))

    return decode(ids)


def round_trip_digest(spark: SparkSession, text: Column, vocabulary: str | None = None) -> Column:
    """Struct of the token count and SHA-256 digests of a text's ids and of their decoded text."""
    shared = _share(spark, vocabulary)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = _model(shared), []
        for text in texts:
            ids = bpe.encode(text)
            decoded = bpe.decode(ids).encode()
            rows.append((ids.count(" ") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
