"""Each stage of the corpus pipeline on small made-up documents, and all of them in a row."""

import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SHARED = "this line of the license stands in many files"
ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"


def frame(spark, texts: dict):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], SCHEMA)


def texts(df) -> dict:
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return {r["doc_id"]: r["text"] for r in df.collect()}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("i1", ITEM), ("i2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    prose = {i: f"The keeper of lighthouse {i} wrote about storm {i * 7} and then about {i * 13} ships that passed." for i in range(20)}
    own = {30: f"{SHARED}\nfirst file", 31: f"{SHARED}\nsecond one", 32: f"{SHARED}\nand a third"}
    odd = {40: None, 41: "", 42: "12 34", 50: prose[3], 60: f"see {ITEM} end"}
    frame(spark, prose | own | odd).write.parquet(f"{root}/documents.parquet")
    return root


def test_texts_without_letters_go(spark, folder):
    kept = texts(pipeline.known_languages(spark, frame(spark, {1: "good words here", 2: None, 3: "", 4: "12 + 34"}), folder))
    assert kept == {1: "good words here"}


def test_shared_lines_stay_in_the_newest(spark, folder):
    kept = texts(pipeline.own_lines(spark, frame(spark, {1: f"{SHARED}\na", 2: f"b\n{SHARED}", 3: SHARED, 4: None, 5: "c\n\nd"}), folder))
    assert kept == {1: "a", 2: "b", 3: SHARED, 4: "", 5: "c\n\nd"}


def test_one_of_each_group_of_copies_stays(spark, folder):
    story = "one two three four five six seven eight nine ten"
    kept = texts(pipeline.one_of_each(spark, frame(spark, {5: story, 2: story.upper(), 9: story, 7: "quite another text about other things", 8: None, 6: ""}), folder))
    assert kept == {2: story.upper(), 7: "quite another text about other things", 6: ""}


def test_documents_with_benchmark_passages_go(spark, folder):
    kept = texts(pipeline.clean_of_benchmarks(spark, frame(spark, {1: f"as {ITEM} says", 2: "alpha beta gamma", 3: None}), folder))
    assert kept == {2: "alpha beta gamma", 3: None}


def test_rows_that_share_an_id_or_have_none_are_documents_of_their_own(spark, folder):
    stories = [f"The {n} of the harbour wrote a long letter about {n} weather and {n} boats." for n in ("keeper", "baker", "doctor")]
    rows = [(1, stories[0]), (1, stories[1]), (1, stories[1]), (1, None), (2, f"see {ITEM} end"), (2, "a clean text"), (None, stories[2]), (None, stories[0]), (None, "12")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)
    kept = lambda df: sorted((str(r["doc_id"]), r["text"] or "") for r in df.collect())
    every = sorted((str(i), t or "") for i, t in rows)
    assert kept(pipeline.known_languages(spark, docs, folder)) == [r for r in every if r[1] not in ("", "12")]
    assert kept(pipeline.clean_of_benchmarks(spark, docs, folder)) == [r for r in every if ITEM not in r[1]]
    single = kept(pipeline.one_of_each(spark, docs, folder))
    assert sorted(t for _, t in single) == sorted({t or "" for _, t in rows})


def test_tokens(spark, folder):
    rows = {r["doc_id"]: r for r in pipeline.tokens(spark, frame(spark, {1: "two words", 2: None}), folder).collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = tokenizer.encode("two words", add_special_tokens=False).ids
    assert (rows[1]["n_tokens"], bytes(rows[1]["ids"])) == (len(ids), b"".join(i.to_bytes(4, "little") for i in ids))
    assert (rows[2]["n_tokens"], bytes(rows[2]["ids"])) == (0, b"")


def test_all_stages(spark, folder):
    rows = {r["doc_id"]: r["n_tokens"] for r in pipeline.run(spark, folder).collect()}
    assert set(rows) == {*range(20), 30, 31, 32} and min(rows.values()) > 0
