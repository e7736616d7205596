"""Operators that judge one text at a time, on small texts made up for the tests."""

import hashlib
import os
import random
import time

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm import bpe, html_text, language_id, pii, quality_classifier, secret_scan


def _vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_bpe_equals_the_tokenizers_library():
    reference = Tokenizer.from_file(_vocabulary())
    with open(_vocabulary(), encoding="utf-8") as f:
        mine = bpe.WordBpe(f.read())
    draw = random.Random(3)
    texts = ["", "Don't stop, it'LL be 2024!", "a" * 3000, "thth" * 300, "x\x1cy  z\n\n", "<|endoftext|> hi <|startoftext|>", "ΣΑΣ é é 日本語"]
    texts += ["".join(draw.choice("abcdeth ing'.,!?0123 \n") for _ in range(200)) for _ in range(200)]
    for text in texts:
        expected = reference.encode(text, add_special_tokens=False).ids
        ids = mine.encode(text)
        assert ids == " ".join(map(str, expected))
        assert mine.decode(ids) == reference.decode(expected, skip_special_tokens=False)


def test_bpe_digest_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "Hello world")], "doc_id long, text string")
    found = {r.doc_id: r for r in rows.select("doc_id", bpe.round_trip_digest(spark, F.col("text")).alias("d")).select("doc_id", "d.*").collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert (found[1].n_tokens, found[1].ids_sha256, found[1].decoded_sha256) == (0, nothing, nothing) == tuple(found[2])[1:]
    assert found[3].n_tokens == 2
    ids = rows.select(bpe.token_ids(spark, F.col("text")).alias("ids"))
    assert [r[0] for r in ids.select(bpe.text_of_ids(spark, F.col("ids"))).collect()] == ["", "", "hello</w> world</w>"]


def test_page_text_keeps_the_article_only():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header><nav><ul><li><a href=x>Menu</a></ul></nav>
      <div class="cookie-notice">We use cookies</div><article><h1>Head &amp; tail</h1><p>First   <b>bo</b>ld<br>line<p>Short.</p>
      <form><input>Sign up</form><div class="comments"><p>Nice article</p></div></article><aside>More</aside><footer>&copy; me</footer></body>"""
    assert html_text.main_text(page) == "Head & tail First bold line Short."


def test_page_text_without_an_article_element():
    text = "A long sentence that makes up the body of this page, again and again. " * 3
    links = "".join(f"<li><a href={i}>link {i}</a></li>" for i in range(9))
    assert html_text.main_text(f"<body><ul>{links}</ul><div><p>{text}</p><p>{text}</p></div><ul>{links}</ul>") == f"{text}{text}".strip()
    assert [html_text.main_text(p) for p in (None, "", "<p></p>", "<<<>", "<body>")] == ["", "", "", html_text.main_text("<<<>"), ""]


def test_personal_data_spans():
    # Made-up contact data; the card number is a published test number.
    text = "Mail a.b@mail.example.com or call +1 (499) 555-6503. Card 4111 1111 1111 1111, host 10.0.0.256 and 10.0.0.25."
    found = [(s.kind, text[s.start : s.end]) for s in pii.find_personal_data(text)]
    assert found == [("email", "a.b@mail.example.com"), ("phone", "+1 (499) 555-6503"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.25")]
    assert [s.kind for s in pii.find_personal_data("IBAN GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert pii.find_personal_data("number 555 123 4567") == [] and pii.find_personal_data(None) == []
    assert [s.kind for s in pii.find_personal_data("phone: 555 123 4567")] == ["local_phone"]


def test_personal_data_is_linear_in_odd_texts():
    for text in ("1" * 300_000, "a." * 150_000, "@" * 300_000, "+1" * 150_000, "1.1." * 80_000):
        pii.find_personal_data(text)


def _prose(draw, letters, n=60):
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 8))) for _ in range(n)).capitalize() + "."


def test_languages_by_held_out_texts(spark):
    draw = random.Random(5)
    letters = {"aa": "aeiounrst", "bb": "äöüchkzwg", "cc": "éèçlmqpuv"}
    rows = [(i, _prose(draw, letters[lang]), lang) for i, lang in enumerate(list(letters) * 40)]
    model = language_id.train(spark.createDataFrame([*rows[:90], (900, None, "aa"), (901, "text", None)], "doc_id long, text string, lang string"))
    names, scores = model.predict([text for _, text, _ in rows[90:]] + [None, "", "12 !?"])
    assert names == [lang for _, _, lang in rows[90:]] + ["und"] * 3
    assert all(0 <= s <= 1 for s in scores) and scores[-3:] == [0, 0, 0]
    empty = language_id.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert empty.predict(["text"]) == (["und"], [0.0])


def test_quality_by_held_out_labels(spark):
    draw = random.Random(6)
    good = [_prose(draw, "aeiounrst") for _ in range(300)]
    bad = [" ".join(w + "$$$" for w in _prose(draw, "aeiounrst").upper().split()) for _ in range(75)]
    texts = spark.createDataFrame(list(enumerate(good[:200] + bad[:50])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 if i < 200 else 0) for i in range(0, 250, 2)], "doc_id long, quality int")
    model = quality_classifier.train(texts, labels)
    rest = spark.createDataFrame([(t,) for t in good[200:] + bad[50:] + [None, ""]], "text string")
    scores = [r[0] for r in rest.select(quality_classifier.scorer(model)("text")).collect()]
    assert min(scores[:100]) >= 0.3 > max(scores[100:125]) and scores[125] == scores[126]
    unlearned = quality_classifier.train(texts, labels.limit(0))
    assert [round(r[0], 3) for r in rest.limit(2).select(quality_classifier.scorer(unlearned)("text")).collect()] == [0.8, 0.8]


def _key(draw):
    return "".join(draw.choice("0123456789abcdef") for _ in range(40))


def test_secrets_are_found_and_removed(spark):
    # All keys are random strings made up for this test.
    draw = random.Random(7)
    rows = [(i, f'On the hill api token = "{_key(draw)}" and more') for i in range(30)]
    rows += [(100 + i, f"See commit {_key(draw)} in the log") for i in range(30)]
    rows += [(200, None), (201, ""), (202, "An extraordinarilylongwordwithoutanydigits here")]
    documents = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, spans string")
    found = secret_scan.find_secrets(documents).collect()
    assert {r.doc_id for r in found} == set(range(30)) and len(found) == 30
    clean = {r.doc_id: r for r in secret_scan.without_secrets(documents).collect()}
    assert clean[0].text == f'On the hill api token = "{secret_scan.REMOVED}" and more' and clean[0].spans == "kept"
    assert all(clean[i].text == text for i, text in rows[30:])
    assert secret_scan.find_secrets(documents.limit(0)).count() == 0


def test_rare_secrets_are_learned_from(spark, monkeypatch):
    # All keys are random strings made up for this test.
    monkeypatch.setattr(secret_scan, "TRAINING_FINDINGS", 100)
    draw = random.Random(8)
    rows = [(i, f'On the hill api token = "{_key(draw)}" and more') for i in range(5)]
    rows += [(100 + i, " ".join(f"See commit {_key(draw)} in the log." for _ in range(50))) for i in range(400)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == list(range(5))


def test_secrets_are_proposed_whole():
    # All passwords and tokens are made up for this test.
    web_token = "eyJhbGciOiJIUzI1NiJ9." + "eyJzdWIiOiIxMjM0NTY3ODkwIn" * 9 + ".Sfl2KxwRJSMeKKF2QT4fwpMeJf36POk6yJV"
    cases = {
        "Your password: Xk9#mQ2!vL.": "Xk9#mQ2!vL", "login(password=Xk9#mQ2!vL)": "Xk9#mQ2!vL", "?token=abcd1234#efgh&user=me": "abcd1234#efgh",
        f'token = "{web_token}"': web_token, f"It sent {web_token} twice": web_token, f'secret: "{"a1B#x9Qz" * 40}"': "a1B#x9Qz" * 40,
    }
    for text, secret in cases.items():
        assert [(text[c["start"] : c["end"]], c["label"]) for c in secret_scan.candidates(text)] == [(secret, 1)]
    for text in ("Our secret: everything counts", "token = sha256(payload)", "see main.3f4a5b6c7d8e9f0a1b2c.js", "www.averylonghostname1.example.com"):
        assert all(c["label"] == 0 for c in secret_scan.candidates(text))


def test_page_text_skips_whole_names_and_never_the_article():
    text = "A long sentence of the article goes on and on."
    kept = (
        '<article class="post category-social">{}</article>', '<div class="content has-sidebar"><article>{}</article></div>',
        '<div class="sidebar"><main>{}</main></div>', '<div class="social"><article>{}</article></div><p>More</p>', '<div class="widget">{}</div>',
    )
    for page in kept:
        assert html_text.main_text(page.format(f'<p>{text}</p><div class="ad-banner">Buy</div><div id="comment-12">Nice</div>')) == text


def test_page_text_keeps_all_lines_of_a_marked_article():
    text = "A long sentence of the article goes on and on. " * 5
    page = f"<main><h1>Title</h1><article><h2><a href=x>Linked heading</a></h2><p>{text}</p><ul><li><a href=y>Reference</a></ul></article></main>"
    assert html_text.main_text(page) == f"Title Linked heading {text}Reference"


def test_account_numbers_end_where_their_country_says():
    # Published example numbers.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for text, accounts in ((f"{german} BIC COBADEFF", [german]), (f"{german} EUR 50", [german]), (f"{british} {german}", [british, german]), (f"{german}1", [])):
        assert [text[s.start : s.end] for s in pii.find_personal_data(text)] == accounts


def test_personal_data_in_a_long_text():
    """Tens of thousands of spans of both sorts take seconds, not minutes; all are made up."""
    text = "write to ann@example.org or phone: 555 123 4567 now, " * 30_000
    start = time.monotonic()
    found = pii.find_personal_data(text)
    assert len(found) == 60_000 and time.monotonic() - start < 60
    assert pii._joined([pii.Span("ip", 5, 9, 1.0), pii.Span("card", 0, 6, 1.0), pii.Span("ip", 11, 12, 1.0)]) == [(0, 9), (11, 12)]


def test_dense_lines_choose_the_parts_of_an_article(monkeypatch):
    text = "This sentence is one of several in a paragraph that readers want to keep. " * 4
    teaser = '<article><h3><a href="x">Other story</a></h3><p><b>By</b> <a href="y">someone</a></p></article>'
    reader = f'<article class="comment"><p>{text}Nice.</p></article>'
    page = f"<body><article><h1>Title</h1><p>{text}</p></article>{teaser * 3}<article><p>{text}End.</p></article>{reader}</body>"
    assert html_text.main_text(page) == f"Title {text}{text}End."
    monkeypatch.setattr(html_text, "threshold", lambda ratios: 0.0)
    assert "Other story" in html_text.main_text(page)
