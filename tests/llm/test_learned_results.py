"""Learned operators: accuracy on documents held out of training, and odd rows."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from servicelens.llm import language, layouts, maintext, quality, queries, wordmodel
from tests.llm.documents import corpus, frame


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = queries.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = found.where("held_out").collect()
    assert len(held) > 200 and np.mean([r["lang"] == r["lang_pred"] for r in held]) > 0.98
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in found.collect())


def test_texts_without_letters_have_no_language():
    model = language.fit([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 20)
    assert [model.predict(t) for t in (None, "", " 12 -- \n")] == [("und", 0.0)] * 3
    assert model.predict("die Katze und der Hund!")[0] == "de" and model.predict("7 the dog " * 50_000)[0] == "en"
    assert language.fit([]).predict("any words") == ("und", 0.0)


def test_rare_languages_are_learned(spark):
    rows = [(i, ("the cat and the dog", "der Hund und die Katze")[i % 2], ("en", "de")[i % 2]) for i in range(2_000)]
    rows += [(5_000 + i, "η γάτα και ο σκύλος", "el") for i in range(5)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=100)
    assert [model.predict(t)[0] for t in ("ο σκύλος και η γάτα", "the dog", "die Katze")] == ["el", "en", "de"]


def test_texts_that_fit_several_languages_stay(spark):
    rows = [(i, "radio taxi hotel", ("en", "de", "fr", "es")[i % 4]) for i in range(80)] + [(100, "12 --", "en"), (101, None, "en")]
    kept = corpus_pipeline.known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(80))


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = queries.text_quality(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = [(r["score"], r["quality"]) for r in scored.where("quality is not null").collect()]
    good, bad = ([s for s, q in rows if q == label] for label in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.97
    assert 0 <= min(good + bad) and max(good + bad) <= 1


def test_quality_covers_the_whole_text():
    model = quality.fit([(b"plain words here " * 20, 1), (b"### $$$ ### " * 20, 0)] * 30)
    clean = b"plain words here " * 10_000
    assert model.probability(clean) > 0.9 > model.probability(clean[: len(clean) // 2] + b"### $$$ ### " * 14_000)
    assert 0 <= model.probability(b"") <= 1 and quality.fit([]).probability(b"any") == 0.5


def test_word_model_counts_and_base_score(spark):
    rows = corpus(6)
    split = lambda t: [w.decode() for w in (t or "").encode().lower().split()] + ["\n"]
    training = [(i, t) for i, t in rows if i % 3]
    counts = Counter(w for _, t in training for w in split(t))
    total, distinct = sum(counts.values()), len(counts)
    got = {r["doc_id"]: r for r in wordmodel.score_documents(frame(spark, rows), frame(spark, training)).collect()}
    assert len(got) == len(rows)
    for i, t in rows:
        words = split(t)
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9) and got[i]["score"] < 0
    assert wordmodel.score_documents(frame(spark, rows[:3]), frame(spark, [])).where("score < 0").count() == 3


def test_word_model_scores_each_row_and_keeps_its_end_apart_from_words(spark):
    # Made-up texts that hold the words of the end's own name.
    rows = [(1, "end of text end"), (1, "of"), (2, "End"), (2, "End"), (None, "new end"), (None, None)]
    training = [t for _, t in rows[:4]]
    counts = Counter(w for t in training for w in [*t.lower().split(), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    want = []
    for i, t in rows:
        words = [*(t or "").lower().split(), "\n"]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        want.append((i or 0, len(words), sum(counts[w] > 0 for w in words), round(base, 9)))
    got = wordmodel.score_documents(frame(spark, rows), frame(spark, rows[:4])).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"], round(r["base_score"], 9)) for r in got) == sorted(want)
    assert {r["train_tokens"] for r in got} == {total}


def test_word_model_beats_unigrams_on_held_out_documents(spark, data_root):
    sums = queries.word_model_scores(spark, f"{data_root}/sf0.1").where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]


def test_chances_of_all_texts_add_up(spark):
    pick = random.Random(1)
    training = [(i, " ".join(pick.choices("aab", k=pick.choice([0, 0, 1, 1, 2])))) for i in range(300)]
    texts = [" ".join(words) for size in range(9) for words in itertools.product("abx", repeat=size)]  # x: any unknown word
    scored = wordmodel.score_documents(frame(spark, list(enumerate(texts))), frame(spark, training))
    assert math.isclose(scored.agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0], 1, abs_tol=0.01)


def test_rare_words_have_pairs_of_their_own(spark):
    pick = random.Random(2)
    common = [f"common{i}" for i in range(1_100)]
    training = [(i, " ".join(pick.sample(common, 1_100)) + f" left{i % 50} right{i % 50}") for i in range(200)]
    texts = [(0, "left1 right1 left2 right2"), (1, "left1 right2 left2 right1")]
    got = {r["doc_id"]: r["score"] for r in wordmodel.score_documents(frame(spark, texts), frame(spark, training)).collect()}
    assert got[0] > got[1] + 1


def test_main_text_of_unseen_layouts():
    model, writer, right = maintext.train(), layouts.LayoutWriter(1234), 0
    for _ in range(200):
        html = writer.page()
        page = maintext._Page(html)
        found = page.chosen(model.predict(page.features())).split()
        right += len(found) > 0 and np.mean([w.startswith("M") for w in found]) > 0.95
    assert right > 180


def test_main_text_of_pages(spark):
    # Made-up pages: references, unclosed tags, hidden parts, and odd ones.
    html = (
        '<html><head><title>T</title><script>var a="<p>x";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
        "<article><h1>Salt &amp; sea</h1><p>One  two\n<b>three</b>.<p>Caf&eacute; four, and five more words here.</article>"
        "<footer>&copy; someone</footer></body></html>"
    )
    rows = [(1, "u", html), (2, None, None), (3, "u", ""), (None, "u", html)]
    got = maintext.report(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = "Salt & sea One two three. Café four, and five more words here."
    assert sorted((str(r["page_id"]), r["text"], r["n_chars"]) for r in got) == [("1", text, len(text)), ("2", "", 0), ("3", "", 0), ("None", text, len(text))]


def test_a_head_without_end_tag_hides_no_text():
    # Made-up pages.
    head, text = "<html><head><meta charset=utf-8><title>T</title><noscript><img src=x>N</noscript>", "Some words."
    for start in ("</head><body>", "<body>", "<p>", "<a href=x>", ""):
        page = maintext._Page(f"{head}{start}{text}")
        page.features()
        assert [t for t in page.texts if t] == [text], start


def test_formulas_and_embedded_content_are_text():
    # Made-up page parts.
    formula = "We know that <math><mi>E</mi> <mo>=</mo> <mi>m</mi><msup><mi>c</mi><mn>2</mn></msup><annotation>E=mc^2</annotation></math> holds."
    page = maintext._Page(f"<p>{formula}</p><object data=x><p>A map of the coast.</p></object>")
    page.features()
    assert [" ".join("".join(t).split()) for t in page.texts if t] == ["We know that E = mc2 holds.", "A map of the coast."]
