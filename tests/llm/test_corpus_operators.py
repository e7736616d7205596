"""Operators that compare documents with each other, against brute-force versions on made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from eventlens.llm import language_model, ngram_join, phrase_index, quality_rules

SCHEMA = "doc_id long, text string"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def _copies(draw, n_families=12):
    """Families of texts in which words were changed, some texts several times over."""
    texts = [None, "", " \n ", "One", "one", "Two words", "É a b", "é a b"]
    for _ in range(n_families):
        family = [[draw.choice("abcdefghijklmnopqrstuvwxyz") * draw.randint(1, 4) for _ in range(draw.choice([12, 60, 300]))]]
        for _ in range(draw.randint(1, 25)):
            words = list(draw.choice(family))
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
            family.append(words)
        texts += [" ".join(words) for words in family]
    return texts


def _groups(texts, n, percent):
    sets = []
    for text in texts:
        words = _words(text)
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set()))
    home = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and home[i] != home[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((home[i], home[j]))
                home = [low if h == high else h for h in home]
    return [(i, len(s), h) for i, (s, h) in enumerate(zip(sets, home))]


def test_near_duplicates_equal_all_pairs(spark):
    texts = _copies(random.Random(11))
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    for n, percent in ((3, 90), (5, 80)):
        found = sorted(tuple(r) for r in ngram_join.near_duplicates(rows, n, percent).collect())
        assert found == _groups(texts, n, percent)
    assert ngram_join.near_duplicates(rows.limit(0), 3, 90).count() == 0


def test_phrases_equal_a_search_of_every_window(spark):
    draw = random.Random(12)
    items = [" ".join(draw.choice("the of and to in rare words here".split()) for _ in range(n)) for n in (3, 13, 20, 40)]
    items += ["the the the the", None, "...", items[2]]
    texts = [None, "", "of " * 50]
    for _ in range(60):
        item = (draw.choice(items) or "").split()
        start = draw.randint(0, max(0, len(item) - 13))
        noise = [draw.choice("the of and to in other text".split()) for _ in range(draw.randint(0, 80))]
        texts.append(" ".join(noise + item[start : start + draw.randint(2, 30)] + noise[:5]).upper())
    documents = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.row.doc_id: (r.n_words, r.n_hit, sorted(r.item_ids), r.row.n_hit) for r in phrase_index.overlaps(documents, bench).collect()}
    pattern = re.compile("[0-9a-z]+")
    for i, text in enumerate(texts):
        words, hit, ids = pattern.findall((text or "").lower()), set(), set()
        for item_id, item in enumerate(items):
            item = pattern.findall(item or "")
            n = min(13, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if item else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    ids.add(item_id)
        assert found[i] == (len(words), len(hit), sorted(ids), "own")


def test_near_matches(spark):
    documents = spark.createDataFrame([(1, "red a b green c blue"), (2, "red a b c d e f green blue"), (3, "red green")], SCHEMA)
    items = spark.createDataFrame([(7, "Blue, green red")], "item_id long, text string")
    assert [tuple(r) for r in phrase_index.near_matches(documents, items, span=6).collect()] == [(1, 7)]


def test_language_model_base_and_gain(spark, monkeypatch):
    draw = random.Random(13)
    texts = [None, "", " a  b "] + [" ".join(draw.choice(["New York", "Los Angeles", "and", "so", f"w{draw.randrange(99)}"]) for _ in range(40)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    known = Counter(w for i, t in enumerate(texts) if i % 4 for w in [*_words(t), None])
    total, distinct = sum(known.values()), len(known)
    results = []
    for size in (10**7, 5_000):
        monkeypatch.setattr(language_model, "PACK_CHARS", size)
        results.append(sorted(language_model.scores(rows, F.col("doc_id") % 4 != 0).collect()))
    for r, again in zip(*results):
        tokens = [*_words(texts[r.doc_id]), None]
        base = sum(math.log10((known[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(known[w] > 0 for w in tokens), total)
        assert abs(r.base_score - base) < 1e-6 and abs(r.score - again.score) < 1e-3
    held_out = [r for r in results[0] if r.doc_id % 4 == 0 and r.doc_id > 3]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)


def test_quality_rules(spark):
    draw = random.Random(14)
    prose = [" ".join("".join(draw.choice("aeinrst") for _ in range(draw.randint(2, 8))) for _ in range(draw.randint(20, 200))) for _ in range(400)]
    odd = [" ".join(w + "$$$" for w in text.split()) for text in prose[:20]]
    bad = [None, "", "too short", "one two three four five six seven " * 4]
    rows = [(i, t, None if i % 2 else "en", "s", "own") for i, t in enumerate(prose + odd + bad)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")
    assert sorted(r.doc_id for r in quality_rules.kept_documents(documents).collect()) == list(range(400))
    verdicts = {r.doc_id: r for r in quality_rules.verdicts(documents).collect()}
    assert [verdicts[i].base_failed for i in range(420, 424)] == [True] * 4 and not verdicts[405].base_failed and not verdicts[405].kept
    assert verdicts[423].counts.n_repeat_words == 28
    assert quality_rules.kept_documents(documents.limit(0)).count() == 0


def test_verdicts_do_not_depend_on_other_sources(spark):
    """A large, scattered source beside another one leaves the distances of the other as they are."""
    draw = random.Random(3)

    def texts(n, longest):
        return [" ".join("".join(draw.choice("aeinrstAEI#") for _ in range(draw.randint(1, longest))) for _ in range(draw.randint(12, 90))) for _ in range(n)]

    rows = [(i, t, "en", "one") for i, t in enumerate(texts(250, 8))]
    more = [(1_000 + i, t, "en", "two") for i, t in enumerate(texts(300, 5) + texts(300, 25))]
    alone, beside = (
        {r.doc_id: (r.distance, r.kept) for r in quality_rules.verdicts(spark.createDataFrame(some, "doc_id long, text string, lang string, source string")).collect()}
        for some in (rows, rows + more)
    )
    assert len(beside) == 850 and {i: (round(beside[i][0], 9), beside[i][1]) for i in alone} == {i: (round(d, 9), k) for i, (d, k) in alone.items()}


def test_spanning_links_connect_what_the_matrix_connects():
    draw = np.random.default_rng(3)
    for rows, columns, share in [(1, 1, 1), (0, 3, 0), (4, 0, 0), (30, 40, 0.02), (30, 40, 0.05), (20, 20, 0.9)]:
        linked = draw.random((rows, columns)) < share
        links = ngram_join.spanning_links(linked)
        assert all(linked[link] for link in links) and len(links) <= max(0, rows + columns - 1)

        def reachable(pairs):
            name = {("r", i): ("r", i) for i in range(rows)} | {("c", j): ("c", j) for j in range(columns)}
            for i, j in pairs:
                old, new = name["r", i], name["c", j]
                name = {k: new if v == old else v for k, v in name.items()}
            groups = {}
            for k, v in name.items():
                groups.setdefault(v, set()).add(k)
            return sorted(map(sorted, groups.values()))

        assert reachable(links) == reachable(zip(*np.nonzero(linked)))


def test_profiles_never_rule_out_a_link():
    draw = np.random.default_rng(5)
    for size in (1, 3, 17, 200, 3000):
        for percent in (80, 90):
            one = draw.integers(-(2**62), 2**62, size)
            for changed in range(0, size, 1 + size // 20):
                other = np.concatenate([one[changed:], draw.integers(-(2**62), 2**62, draw.integers(0, changed + 1))])
                shared = len(np.intersect1d(one, other))
                if 100 * shared >= percent * (len(one) + len(other) - shared):
                    assert ngram_join.possible_links([ngram_join.profile(one)], [ngram_join.profile(other)], percent).all()


def test_linked_sets_always_meet():
    draw = np.random.default_rng(6)
    linked = 0
    for percent in (50, 80, 90):
        for size in (1, 2, 5, 9, 10, 11, 19, 21, 60, 400):
            for _ in range(40):
                one = draw.integers(-(2**62), 2**62, size)
                dropped = draw.integers(0, 1 + size * (100 - percent) // 100)
                other = np.concatenate([one[dropped:], draw.integers(-(2**62), 2**62, draw.integers(0, 1 + size // 4))])
                if 100 * (size - dropped) < percent * (dropped + len(other)) or len(other) == size - dropped == size:
                    continue
                row, key = ngram_join.meeting_keys([one, other], percent)
                assert set(key[row == 0]) & set(key[row == 1])
                linked += 1
    assert linked > 300


def test_meeting_keys_of_no_sets():
    assert [len(part) for part in ngram_join.meeting_keys([], 90)] == [0, 0]
