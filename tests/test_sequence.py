import random

import pandas as pd

from tessera.operators.sequence import next_in_order


def test_next_in_order_matches_pandas_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = [("hot" if rng.random() < 0.7 else rng.choice(["a", "b", None]), rng.randint(0, 50), i, rng.choice(["x", "y", None]))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t int, n long, v string")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = next_in_order(df, ["k"], ["t", "n"], ["v", "n"]).toPandas()
        parts = df.repartitionByRange("k", "t", "n").rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts > 1
    pdf = pd.DataFrame(rows, columns=["k", "t", "n", "v"]).sort_values(["t", "n"])
    pdf["kk"] = pdf["k"].fillna("\0")
    pdf["next_v"] = pdf.groupby("kk")["v"].shift(-1)
    pdf["next_n"] = pdf.groupby("kk")["n"].shift(-1)
    want = {r.n: (r.next_v if isinstance(r.next_v, str) else None, None if pd.isna(r.next_n) else int(r.next_n))
            for r in pdf.itertuples()}
    have = {r.n: (r.next_v, None if pd.isna(r.next_n) else int(r.next_n)) for r in got.itertuples()}
    assert have == want


def test_last_value_in_order_matches_pandas_with_a_hot_key(spark):
    from tessera.operators.sequence import last_value_in_order
    rng = random.Random(11)
    rows = [("hot" if rng.random() < 0.7 else rng.choice(["a", "b"]), rng.randint(0, 60), i,
             rng.choice([None, None, None, rng.randint(1, 99)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t int, n long, v long")
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = last_value_in_order(df, ["k"], ["t", "n"], "v", "last_v").toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    pdf = pd.DataFrame(rows, columns=["k", "t", "n", "v"]).sort_values(["k", "t", "n"])
    pdf["last_v"] = pdf.groupby("k")["v"].ffill()
    want = {r.n: (None if pd.isna(r.last_v) else int(r.last_v)) for r in pdf.itertuples()}
    have = {r.n: (None if pd.isna(r.last_v) else int(r.last_v)) for r in got.itertuples()}
    assert have == want
