"""Property: the content fingerprint ignores row order and sees every duplicate."""

from hypothesis import given, settings
from hypothesis import strategies as st

from servicelens.operators.fingerprint import frame_fingerprint

rows_strategy = st.lists(st.tuples(st.integers(-5, 5), st.one_of(st.none(), st.text(max_size=3))), min_size=1, max_size=8)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, seed=st.randoms(use_true_random=False))
def test_order_insensitive_duplicate_sensitive(spark, rows, seed):
    schema = "k int, v string"
    shuffled = list(rows)
    seed.shuffle(shuffled)
    a = frame_fingerprint(spark.createDataFrame(rows, schema))
    b = frame_fingerprint(spark.createDataFrame(shuffled, schema))
    c = frame_fingerprint(spark.createDataFrame(rows + rows[:1], schema))
    assert a == b != c
