from pyspark.sql import functions as F

from tessera.plans import polarity as PL


def test_held_out_accuracy_and_consistency(spark, sf001):
    preds = PL.post_polarity_classifier(spark, sf001)
    posts = spark.read.parquet(f"{sf001}/sentiment_posts.parquet")
    held = posts.filter(F.col("target").isin(0, 4) & (F.pmod("ids", F.lit(5)) == 0))
    assert preds.count() == held.count()
    assert PL.accuracy(preds).collect()[0].accuracy >= 0.70
    rows = preds.collect()
    assert all((r.predicted == 4) == (r.probability_positive > 0.5) for r in rows)
    assert all(0.0 <= r.probability_positive <= 1.0 for r in rows)


def test_equal_text_equal_prediction(spark, sf001):
    train, _ = PL.split_posts(spark.read.parquet(f"{sf001}/sentiment_posts.parquet"))
    stops = ["the"]
    model = PL.fit_polarity(train, stops)
    # Made-up posts for the test: two rows share a text.
    probe = spark.createDataFrame([(1, 0, "so happy today :)"), (2, 4, "so happy today :)"), (3, 0, "awful day")],
                                  "ids long, target int, text string")
    got = {r.ids: r.probability_positive for r in PL.predict_polarity(model, probe, stops).collect()}
    assert got[1] == got[2]
