"""Properties over generated rows: round trips and counting laws."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from devicewire.operators.messages import decode, encode
from devicewire.operators.words import word_count

TEXT = st.one_of(st.none(), st.text(max_size=30), st.sampled_from(["", " ", "  a ", 'say "hi"', "a\\b", "é ü 中", "\t\n"]))
ROW = st.tuples(
    st.text(min_size=1, max_size=24),
    st.text(min_size=1, max_size=26),
    TEXT,
    TEXT,
    st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1)),
)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=40))
def test_decode_undoes_encode(spark, rows):
    schema = "coreid string, published_at string, data string, event string, ttl bigint"
    df = spark.createDataFrame(rows, schema)
    encoded = encode(df.selectExpr("*", "monotonically_increasing_id() AS offset"), keep=("offset",))
    records = encoded.selectExpr(
        "0 AS partition", "offset", "current_timestamp() AS timestamp", "CAST(NULL AS BINARY) AS key",
        "CAST(value AS BINARY) AS value",
    )
    back = sorted(tuple(r) for r in decode(records).select("coreid", "published_at", "data", "event", "ttl").collect())
    assert back == sorted(rows)


@SETTINGS
@given(texts=st.lists(TEXT, min_size=1, max_size=40))
def test_word_counts_sum_to_spaces_plus_texts(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    total = sum(r["count"] for r in word_count(df, "t", "w").collect())
    assert total == sum(t.count(" ") + 1 for t in texts if t is not None)
