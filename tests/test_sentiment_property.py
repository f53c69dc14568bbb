"""Property: lexicon sentiment agrees with a direct Python rendering of the scoring rules."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from servicelens.operators import text as TX
from tests.helpers import lexicon

POLARITY = {"good": (70, 60), "slow": (-30, 39), "great": (80, 75)}
INTENSIFIERS = {"very": 130, "quite": 110}
NEGATIONS = ("not", "never")


def py_sentiment(text: str) -> tuple[float, float]:
    words = re.findall(r"[a-zà-ÿ']+", text.lower())
    ps, ss = [], []
    for i, w in enumerate(words):
        if w not in POLARITY:
            continue
        p, s = POLARITY[w][0] / 100, POLARITY[w][1] / 100
        prev = words[i - 1] if i >= 1 else None
        neg_at = i - 1
        if prev in INTENSIFIERS:
            p, s = p * INTENSIFIERS[prev] / 100, s * INTENSIFIERS[prev] / 100
            neg_at = i - 2
        negw = words[neg_at] if neg_at >= 0 else None
        if negw is not None and (negw in NEGATIONS or negw.endswith("n't")):
            p = p * -0.5
        ps.append(p)
        ss.append(s)
    if not ps:
        return 0.0, 0.0
    return max(-1.0, min(1.0, sum(ps) / len(ps))), max(0.0, min(1.0, sum(ss) / len(ss)))


words = st.sampled_from(["good", "Good", "slow", "great", "very", "quite", "not", "never", "don't", "it", "is", "!", ",", "7"])


@settings(max_examples=5, deadline=None)
@given(texts=st.lists(st.lists(words, max_size=8).map(" ".join), min_size=1, max_size=40))
def test_sentiment_matches_python(spark, texts):
    t = spark.createDataFrame([(str(i), text) for i, text in enumerate(texts)], "number string, short_description string")
    scored = TX.sentiment_scores(t, lexicon(spark, POLARITY, INTENSIFIERS, NEGATIONS)).collect()
    assert len(scored) == len(texts)
    for number, polarity, subjectivity in scored:
        assert (polarity, subjectivity) == pytest.approx(py_sentiment(texts[int(number)]), abs=1e-12)
