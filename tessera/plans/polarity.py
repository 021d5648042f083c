"""Post polarity learned from text: cleaned tokens, hashed term frequencies weighted by inverse
document frequency, and logistic regression, trained and scored as Spark ML stages.

Only the text enters the features, so equal texts get equal predictions. The split is fixed by the
post id (ids % 5 == 0 is held out), so it does not change between runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import clean_post, remove_stopwords, split_ws
from tessera.plans.posts import default_stop_words
from tessera.session import new_work_dir
from tessera.sources.tables import read_table


def with_tokens(posts: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    cleaned = clean_post(remove_stopwords(F.coalesce(F.col("text"), F.lit("")), list(stop_words)))
    return posts.withColumn("tokens", split_ws(F.lower(cleaned)))


def polarity_pipeline(num_features: int = 1 << 18) -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def split_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows (ids % 5 != 0) and held-out rows (ids % 5 == 0), targets 0 and 4 only."""
    labelled = posts.filter(F.col("target").isin(0, 4))
    held_out = F.pmod(F.col("ids"), F.lit(5)) == 0
    return labelled.filter(~held_out), labelled.filter(held_out)


def fit_polarity(train: DataFrame, stop_words: Sequence[str]) -> PipelineModel:
    data = with_tokens(train, stop_words).withColumn("label", (F.col("target") == 4).cast("double"))
    return polarity_pipeline().fit(data)


def predict_polarity(model: PipelineModel, posts: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    scored = model.transform(with_tokens(posts, stop_words))
    p = F.get(vector_to_array(F.col("probability")), 1)
    return scored.select("ids", "target", F.when(p > 0.5, F.lit(4)).otherwise(F.lit(0)).alias("predicted"),
                         p.alias("probability_positive"))


def accuracy(predictions: DataFrame) -> DataFrame:
    return predictions.agg(F.avg((F.col("predicted") == F.col("target")).cast("double")).alias("accuracy"),
                           F.count(F.lit(1)).alias("rows"))


def post_polarity_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the training split only, store the fitted model, write the held-out accuracy and
    return the held-out predictions."""
    stops = default_stop_words()
    train, test = split_posts(read_table(spark, tables_dir, "sentiment_posts"))
    model = fit_polarity(train, stops)
    root = new_work_dir(spark, "post_polarity")
    model.write().save(f"{root}/model")
    predictions = predict_polarity(PipelineModel.load(f"{root}/model"), test, stops)
    predictions.write.parquet(f"{root}/predictions")
    stored = spark.read.parquet(f"{root}/predictions")
    accuracy(stored).write.json(f"{root}/accuracy")
    return stored
