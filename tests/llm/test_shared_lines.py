"""Lines shared by many documents, held against a plain count over all of them."""

import hashlib
import random
import re
import string
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventlens.llm import queries, shared_lines
from eventlens.llm.shared_lines import without_shared_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def key(line: str) -> str:
    return re.sub(r"\A[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", line).translate(LOWER)


def expected(documents: dict[int, str | None], least=3, length=20) -> dict[int, tuple]:
    holders = defaultdict(set)
    for doc_id, text in documents.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    found = {}
    for doc_id, text in documents.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < length or len(holders[key(x)]) < least or max(holders[key(x)]) == doc_id]
        found[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return found


def made_up(n: int) -> dict[int, str | None]:
    draw = random.Random(5)
    pool = ["All rights reserved, honest.", "  ALL rights reserved, HONEST.\t", "ÄRGER mit Umlauten im Text", "ärger mit Umlauten im Text", "short", "", "exactly twenty chars", "nineteen characters", "\x0bpadded line with tabs\x0c\r"]
    texts = {i: "\n".join(draw.choice(pool) if draw.random() < 0.6 else f"A line that only text {i % 40} has" for _ in range(draw.randrange(9))) for i in range(n)}
    return texts | {n: None, n + 1: "", n + 2: "\n\n", n + 3: "All rights reserved, honest.\n" * 3_000}


@pytest.mark.parametrize("batches, hot", [(1, 10_000), (4, 10_000), (9, 10)])
def test_texts_equal_a_plain_count(spark, monkeypatch, batches, hot):
    """In one batch, in several, and in so many that runs are merged."""
    monkeypatch.setattr(shared_lines, "_HOT", hot)
    documents = made_up(150)
    frame = spark.createDataFrame(list(documents.items()), "doc_id long, text string").withColumn("gone", F.lit("own column")).repartition(4)
    rows = without_shared_lines(frame, batches=batches).select("row.doc_id", "n_lines", "n_dropped", "text").collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == expected(documents) and len(rows) == len(documents)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


def test_documents_without_id_and_no_documents(spark):
    line = "A line of more than twenty characters"
    frame = spark.createDataFrame([(None, line), (1, line), (2, line), (2, line)], "doc_id long, text string")
    found = without_shared_lines(frame).select("row.doc_id", "n_dropped").collect()
    assert sorted(map(str, (r.n_dropped for r in found if r.doc_id == 1))) == ["1"] and sum(r.n_dropped for r in found) == 1
    assert without_shared_lines(frame.limit(0)).collect() == []


def test_query_columns(spark, odd_dir):
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    found = {r[0]: tuple(r[1:]) for r in queries.texts_without_shared_lines(spark, odd_dir).collect()}
    assert found == {k: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for k, (n, gone, text) in expected(documents).items()}
