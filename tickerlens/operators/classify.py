"""A three-class post sentiment classifier trained and applied with Spark ML.

The classifier learns from posts whose tone a reader has judged, so it also
knows opinions in words that the lexicon lacks: hashed term frequencies with
IDF weights feed a multinomial logistic regression.  A fitted pipeline is
saved and can be loaded instead of retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_post_text
from .topics import TERM_PATTERN

CLASSES = ["positive", "negative", "neutral"]
HASH_WIDTH = 1 << 16


def label_index(polarity: Column) -> Column:
    return (F.when(polarity == "positive", 0.0).when(polarity == "negative", 1.0)
            .otherwise(2.0))


def dominant_label(pos: Column, neg: Column, neu: Column) -> Column:
    """The largest class; ties go to positive, then negative."""
    return (F.when((pos >= neg) & (pos >= neu), "positive")
            .when(neg >= neu, "negative").otherwise("neutral"))


def training_posts(labelled: DataFrame) -> DataFrame:
    """Cleaned content and label of the judged posts that are not held out."""
    return (labelled.where(~F.col("held_out") & F.col("label").isin(*CLASSES))
            .select(clean_post_text(F.col("content")).alias("content"), "label"))


def fit_classifier(labelled: DataFrame, text_col: str = "content",
                   label_col: str = "label", max_iter: int = 50) -> PipelineModel:
    data = labelled.withColumn("_label", label_index(F.col(label_col)))
    stages = [
        RegexTokenizer(inputCol=text_col, outputCol="_terms", pattern=TERM_PATTERN,
                       gaps=False, toLowercase=True),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=HASH_WIDTH),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=2),
        LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial",
                           maxIter=max_iter, regParam=0.01, probabilityCol="_prob",
                           rawPredictionCol="_raw", predictionCol="_pred"),
    ]
    return Pipeline(stages=stages).fit(data)


def classify(model: PipelineModel, posts: DataFrame, keep: list[str]) -> DataFrame:
    """Class probabilities (positive, negative, neutral) and the dominant label."""
    scored = model.transform(posts).withColumn("_p", vector_to_array("_prob"))
    probs = [F.coalesce(F.try_element_at("_p", F.lit(i + 1)), F.lit(0.0)).alias(c)
             for i, c in enumerate(CLASSES)]
    staged = scored.select(*keep, *probs)
    return staged.withColumn("label", dominant_label(F.col("positive"), F.col("negative"),
                                                     F.col("neutral")))
