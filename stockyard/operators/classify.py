"""Sector prediction from company descriptions (Spark ML, trained on the cluster)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sector_model(train: DataFrame, features: int = 1 << 18):
    """Fit word TF-IDF + multinomial logistic regression on (about, sector) rows.

    Each L-BFGS iteration is one distributed aggregation of gradients over
    the training rows, so fitting scales out with the data; the model itself
    is at most (classes x hashed features), independent of the row count.
    Features without a word, or alike in all rows, tell nothing and are left
    out of it. Training goes on until the loss no longer improves. Features are computed once and
    kept, with spill to disk, while the iterations read them."""
    prepare = Pipeline(stages=[
        StringIndexer(inputCol="sector", outputCol="label"),
        RegexTokenizer(inputCol="about", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="weighed"),
        VarianceThresholdSelector(featuresCol="weighed", outputCol="features"),
    ]).fit(train)
    rows = prepare.transform(train).select("label", "features").persist()
    classifier = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=1000,
                                    tol=1e-4, family="multinomial").fit(rows)
    rows.unpersist()
    return PipelineModel([*prepare.stages, classifier])


def predict_sectors(model, rows: DataFrame) -> DataFrame:
    """Predicted sector and its posterior probability for (stock_id, about,
    held_out) rows."""
    labels = model.stages[0].labels
    scored = model.transform(rows.withColumn("sector", F.lit(labels[0])))
    named = IndexToString(inputCol="prediction", outputCol="predicted_sector", labels=labels).transform(scored)
    return named.select(
        "stock_id", "predicted_sector",
        F.array_max(vector_to_array("probability")).alias("confidence"), "held_out",
    )
