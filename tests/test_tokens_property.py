"""Property: cleaned tokens agree with a direct Python rendering of the rules."""

from hypothesis import given, settings
from hypothesis import strategies as st

from servicelens.operators import text as TX
from tests.helpers import word_lists

STOPS = frozenset({"the", "and", "was"})
LEMMAS = {"mice": "mouse", "data": "data"}


def py_lemma(t: str) -> str:
    if t in LEMMAS:
        return LEMMAS[t]
    if t.endswith("ies") and len(t) > 4:
        return t[:-3] + "y"
    if t.endswith(("sses", "xes", "ches", "shes")):
        return t[:-2]
    if t.endswith("s") and not t.endswith(("ss", "us", "is")):
        return t[:-1]
    return t


def py_tokens(text: str) -> list[str]:
    return [py_lemma(t) for t in text.lower().split() if t not in STOPS and len(t) >= 3]


words = st.sampled_from(
    ["The", "MICE", "batteries", "boxes", "classes", "status", "ties", "Ünïcode", "éclairs", "data,", "a", "was", "bus",
     "analysis", "caches", "wishes", "x", "  ", "\t", "\n", "　", "日本語テキスト"]
)


@settings(max_examples=5, deadline=None)
@given(texts=st.lists(st.lists(words, max_size=10).map(" ".join), min_size=1, max_size=40))
def test_tokens_match_python(spark, texts):
    t = spark.createDataFrame([(str(i), text) for i, text in enumerate(texts)], "number string, short_description string")
    got = {r["number"]: r["tokens"] for r in TX.clean_tokens(t, word_lists(spark, STOPS, lemmas=LEMMAS)).collect()}
    assert got == {str(i): py_tokens(text) for i, text in enumerate(texts)}


def test_tokens_stay_in_their_tickets_row(spark):
    # Made-up word lists: a stop word that is an exception too, and words with one.
    stops = spark.createDataFrame([("the", "general"), ("mice", "general"), ("disk", "bigram")], "word string, list_name string")
    lemmas = spark.createDataFrame([("mice", "mouse"), ("geese", "goose"), ("at", "to")], "word string, lemma string")
    t = spark.createDataFrame([("A", "The geese  at disks, DISKS mice queries"), ("B", None)], "number string, short_description string")
    tokens = TX.clean_tokens(t, TX.WordLists(stops, lemmas))
    plan = tokens._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan
    assert {r["number"]: r["tokens"] for r in tokens.collect()} == {"A": ["goose", "disks,", "disk", "query"], "B": []}
    none = TX.WordLists(stops.limit(0), lemmas.limit(0))
    assert {r["number"]: len(r["tokens"]) for r in TX.clean_tokens(t, none).collect()} == {"A": 6, "B": 0}
