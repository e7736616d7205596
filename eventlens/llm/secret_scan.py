"""Credentials left in texts, without the usual false alarms.

Patterns propose long random-looking strings, tokens of several such strings
joined by dots, and values with a credential's name before them, quoted or not.
A random forest then decides by the candidate's
length, how its characters change between letters, digits and cases, how much
of it is made of words of the same text, whether it is part of a path, and the
words beside it.

The forest learns from labelled findings: reviewed ones, where given, and those
that clear rules decide, such as keys of a known format or strings that follow
the word "commit". Without findings of both kinds there is nothing to learn,
and every candidate is reported that no rule clears. Null and empty texts hold
nothing. Spans count code points and exclude their end.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.sampling import drawn
from eventlens.workdir import stored

#: Most labelled findings of either kind that a forest is trained on.
TRAINING_FINDINGS = 50_000
LEAST_PROBABILITY = 0.5
REMOVED = "[secret removed]"

CREDENTIAL_WORDS = frozenset("api apikey auth authorization bearer credential credentials key passphrase passwd password private pwd secret token".split())
#: Names of random-looking strings that are meant to be seen.
PUBLIC_WORDS = frozenset("checksum commit digest etag guid hash integrity md5 revision rev sha sha1 sha256 sha512 uuid version".split())

_LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9_=-]++(?:\.[A-Za-z0-9_=-]*+)+(?<!\.)")
_NAME = r"""(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|api_?key|credentials?)["']?\s{0,3}[:=]\s{0,3}"""
_QUOTED = re.compile(_NAME + r"""(["'])((?:(?!\1)\S){8,}+)\1""")
#: Ends before a space, the next setting of a list, a closing tag, and a quote that closes the whole setting.
_UNQUOTED = re.compile(_NAME + r"""(?!["'])((?:(?![&;,]\w[\w ]*+=|</?[a-z][a-z0-9]*+\s*+/?+>|["'](?:[\s,;:)\]}>&]|$))\S){8,}+)""")
_CALL = re.compile(r"(?:[A-Za-z_]{3,}+[0-9]*+\.?|[a-z]{2}\.)++[(\[](?:.*[)\]]|['\"].*)?")
_CAMEL = re.compile("[A-Z]?[a-z]{2,}+(?:[A-Z][a-z]{2,}+)*+")
_PLAIN_PIECE = re.compile("[A-Z]?[a-z]+|[0-9]+")
#: Formats that well-known services give their keys.
_KNOWN = re.compile(r"AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{20,}|AIza[A-Za-z0-9_-]{35}|glpat-[A-Za-z0-9_-]{20,}|eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_UUID = re.compile(r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")
_WORD = re.compile(r"[A-Za-z][a-z]+|[A-Z]+|[0-9]+")
_NEAR = 40


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def _without_closing(text: str, start: int, end: int) -> int:
    """The end of an unquoted value without the punctuation of the sentence or call around it."""
    while end > start and (text[end - 1] in ".,;:" or text[end - 1] in ")]}" and text.find("([{"[")]}".index(text[end - 1])], start, end) < 0):
        end -= 1
    return end


def _is_wording(value: str) -> bool:
    """Whether an unquoted value consists of words, or is a name or call in a program."""
    parts = [p for p in re.split("[._/'’-]+", value.rstrip("!?")) if p]
    return bool(_CALL.fullmatch(value)) or all(p.isalpha() and (p[1:] == p[1:].lower() or p == p.upper() or bool(_CAMEL.fullmatch(p))) for p in parts)


def _is_token(value: str) -> bool:
    """Whether dots join the parts of one token, not the names in a path, host or file name."""
    parts = value.split(".")
    return max(map(len, parts)) >= 16 and not any(map(_PLAIN_PIECE.fullmatch, parts))


def _spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Candidates from left to right, none within another: named values come first, then tokens, then long strings."""
    named = [(*m.span(2), "quoted") for m in _QUOTED.finditer(text)]
    named += [(m.start(1), end, "unquoted") for m in _UNQUOTED.finditer(text) if (end := _without_closing(text, *m.span(1))) - m.start(1) >= 8]
    tokens = [(*m.span(), "") for m in _TOKEN.finditer(text) if _is_token(m.group())]
    found: list[tuple[int, int, str]] = []
    for more in (named, tokens, [(*m.span(), "") for m in _LONG.finditer(text)]):
        kept, end, at = [], 0, 0
        for span in sorted(more, key=lambda s: (s[0], -s[1])):
            while at < len(found) and found[at][1] <= span[0]:
                at += 1
            if span[0] >= end and (at == len(found) or found[at][0] >= span[1]):
                kept.append(span)
                end = span[1]
        found = sorted(found + kept)
    yield from found


def candidates(text: str | None) -> list[dict]:
    """Spans that may be secrets, with their features and the label that a clear rule gives."""
    found, words = [], None
    for start, end, setting in _spans(text) if text else ():
        if words is None:
            words = Counter(w.lower() for w in re.findall("[A-Za-z]{3,}", text))
        value = text[start:end]
        kinds = [_kind(c) for c in value]
        n, counts = len(value), Counter(kinds)
        before, after = text[max(0, start - _NEAR) : start], text[end : end + 10]
        near = [w.lower() for w in re.findall("[A-Za-z0-9]+", before)[-3:]]
        own = [w for w in _WORD.findall(value) if len(w) > 2 and w.isalpha()]
        covered = sum(len(w) for w in own if words[w.lower()] > (w == value)) / n
        named, public = bool(setting) or not CREDENTIAL_WORDS.isdisjoint(near), not PUBLIC_WORDS.isdisjoint(near)
        in_path = before[-1:] in ("/", "\\", ".", "@") or after[:1] in ("/", "\\", "@") or value.count("/") > 2 or bool(re.match(r"\.[a-z]{2,4}\b", after))
        entropy = -sum(k / n * math.log2(k / n) for k in Counter(value).values())
        assigned = bool(re.search(r"[:=]\s*[\"']?$", before))
        random = counts[0] >= 2 and counts[0] < n and entropy > 2.5
        wording = setting == "unquoted" and _is_wording(value)
        if _KNOWN.fullmatch(value) or not wording and named and assigned and random and not in_path:
            label = 1
        elif counts[0] in (0, n) and not (named and assigned) or _UUID.fullmatch(value) or public or in_path or wording or entropy < 2:
            label = 0
        else:
            label = None
        changes = Counter(zip(kinds, kinds[1:]))
        features = [
            math.log(n), entropy, covered, *(counts[k] / n for k in range(4)), sum(v for (a, b), v in changes.items() if a != b) / n,
            (changes[0, 1] + changes[1, 0] + changes[0, 2] + changes[2, 0]) / n, (changes[1, 2] + changes[2, 1]) / n, in_path, named, public, assigned, wording,
        ]
        found.append({"start": start, "end": end, "label": label, "features": [float(f) for f in features]})
    return found


def find_secrets(documents: DataFrame, reviewed: DataFrame | None = None) -> DataFrame:
    """(doc_id, start, end, probability) of every secret in ``documents`` (doc_id, text).

    ``reviewed`` (doc_id, start, secret) labels findings by hand, and counts before the rules.
    """

    @F.pandas_udf("array<struct<start int, end int, label int, features array<double>>>")
    def propose(texts: pd.Series) -> pd.Series:
        return texts.map(candidates)

    found = documents.select("doc_id", F.explode(propose("text")).alias("c")).select("doc_id", "c.*")
    if reviewed is not None:
        found = found.join(reviewed.dropDuplicates(["doc_id", "start"]), ["doc_id", "start"], "left")
        found = found.withColumn("label", F.coalesce(F.col("secret").cast("int"), "label")).drop("secret")
    found = stored(found, "secret-scan")
    n, n_secret = found.where("label is not null").agg(F.count("*"), F.sum("label")).first()
    if not n_secret or n_secret == n:
        return found.where("label is distinct from 0").select("doc_id", "start", "end", F.lit(1.0).alias("probability"))
    found = found.withColumn("vector", array_to_vector("features"))
    # Each kind is drawn for itself, so that rare secrets are not lost among many harmless strings.
    of_kind = F.when(F.col("label") == 1, n_secret).otherwise(n - n_secret)
    labelled = found.where("label is not null").where(drawn(F.struct("doc_id", "start"), of_kind, TRAINING_FINDINGS))
    n, n_secret = labelled.agg(F.count("*"), F.sum("label")).first()
    # Either kind counts alike, however rare it is.
    weight = F.when(F.col("label") == 1, n / n_secret).otherwise(n / (n - n_secret))
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", weightCol="weight", numTrees=40, maxDepth=6, seed=7)
    judged = forest.fit(labelled.withColumn("weight", weight)).transform(found)
    judged = judged.select("doc_id", "start", "end", vector_to_array("probability")[1].alias("probability"))
    return judged.where(F.col("probability") >= LEAST_PROBABILITY)


def without_secrets(documents: DataFrame, reviewed: DataFrame | None = None) -> DataFrame:
    """All ``documents``, with a mark in place of each secret in their texts."""
    spans = find_secrets(documents, reviewed).groupBy(F.col("doc_id").alias("of")).agg(F.sort_array(F.collect_set(F.struct("start", "end")), asc=False).alias("spans"))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id")).join(spans, F.col("id").eqNullSafe(F.col("of")), "left")
    clean = F.aggregate(
        F.coalesce("spans", F.array()), F.col("row.text"),
        lambda text, s: F.concat(F.substring(text, F.lit(1), s["start"]), F.lit(REMOVED), F.substring(text, s["end"] + 1, F.length(text))),
    )
    return rows.select(F.col("row").withField("text", clean).alias("row")).select("row.*")
