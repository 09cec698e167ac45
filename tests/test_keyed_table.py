import tempfile

from helpers import messages, payload
from plantwatch.plans.streams import upsert_readings
from plantwatch.sinks.keyed_table import upsert


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_laws(spark):
    rows = [(payload(point=f"p{i % 3}", temp=str(i)), i, i) for i in range(12)] + [("{bad", 20, 3)]
    everything = messages(spark, rows)
    a = messages(spark, rows[:7])
    b = messages(spark, rows[4:])
    whole = upsert_readings(spark, [everything])
    split = upsert_readings(spark, [b, a, b])
    assert _rows(whole) == _rows(split)
    assert whole.count() == 12


def test_same_load_twice_changes_nothing(spark):
    root = f"{tempfile.mkdtemp(prefix='keyed-')}/t"
    df = spark.createDataFrame([("t", 0, 1, "x"), ("t", 0, 2_000_000, "y"), ("t", 1, 1, "z")],
                               "topic string, partition int, offset bigint, v string")
    upsert(spark, root, df)
    first = _rows(spark.read.parquet(root))
    upsert(spark, root, df)
    assert _rows(spark.read.parquet(root)) == first
    upsert(spark, root, spark.createDataFrame([("t", 0, 1, "x2")], df.schema))
    after = {(r["partition"], r["offset"]): r["v"] for r in spark.read.parquet(root).collect()}
    assert after == {(0, 1): "x2", (0, 2_000_000): "y", (1, 1): "z"}
