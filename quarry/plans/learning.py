"""Models on Spark ML: RFM customer segments and a loss-line classifier.

Both train with Spark's distributed estimators (k-means|| initialisation and
Lloyd iterations; gradient-boosted trees) on features built with built-in
transformers, and score with the fitted pipeline; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.marketplace import rfm_metrics
from quarry.session import materialize
from quarry.sources.tables import RetailStar, load_marketplace, load_retail_star

RFM_FEATURES = ("recency_days", "frequency", "monetary")


def rfm_kmeans_segments(
    metrics: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30
) -> DataFrame:
    """Cluster people on standardised recency, frequency and monetary value.

    Returns every person with its metrics and ``segment`` (0..k-1), plus the
    segment's size and mean metrics, so segments can be named by what they hold.
    """
    n = metrics.count()
    k = max(2, min(k, n))
    data = metrics.select(
        "customer_unique_id",
        *RFM_FEATURES,
        *[F.col(c).cast("double").alias(f"__f_{c}") for c in RFM_FEATURES],
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"__f_{c}" for c in RFM_FEATURES], outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
            KMeans(
                k=k, seed=seed, maxIter=max_iter, featuresCol="__features", predictionCol="segment"
            ),
        ]
    )
    if n < 2:
        # k-means needs two points; zero or one person forms one segment.
        scored = data.withColumn("segment", F.lit(0))
    else:
        scored = pipeline.fit(data).transform(data)
    scored = scored.select(
        "customer_unique_id", *RFM_FEATURES, *[f"__f_{c}" for c in RFM_FEATURES], "segment"
    )
    profile = scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("segment_size"),
        *[F.avg(f"__f_{c}").alias(f"segment_mean_{c}") for c in RFM_FEATURES],
    )
    return scored.join(F.broadcast(profile), "segment").select(
        "customer_unique_id",
        F.col("recency_days").cast("int"),
        F.col("frequency").cast("bigint"),
        F.col("monetary"),
        F.col("segment").cast("int"),
        "segment_size",
        *[f"segment_mean_{c}" for c in RFM_FEATURES],
    )


LOSS_CATEGORICAL = ("category", "sub_category", "region", "ship_mode")
LOSS_NUMERIC = ("discount", "quantity")
# Training lines that one task holds as feature vectors.
LINES_PER_TASK = 100_000


def order_lines(star: RetailStar) -> DataFrame:
    """Items with their product and order attributes, labelled by loss."""
    return (
        star.items.select("row_id", "order_id", "product_key", "discount", "quantity", "profit")
        .join(star.products.select("product_key", "category", "sub_category"), "product_key")
        .join(star.orders.select("order_id", "region", "ship_mode"), "order_id")
        .select(
            "row_id",
            *[F.col(c).cast("double").alias(c) for c in LOSS_NUMERIC],
            *LOSS_CATEGORICAL,
            (F.col("profit") < 0).cast("double").alias("label"),
        )
    )


def is_test_line() -> F.Column:
    """Held-out lines: row ids divisible by 5."""
    return F.col("row_id") % 5 == 0


def loss_line_classifier(star: RetailStar, seed: int = 11, max_iter: int = 12) -> DataFrame:
    """Train on lines whose row id is not divisible by 5; score the others.

    Gradient-boosted trees over discount, quantity and one-hot product and
    order attributes (profit and sales are not features).  Returns
    ``row_id`` and ``loss_probability`` for every held-out line.
    """
    lines = materialize(order_lines(star))
    train = lines.filter(~is_test_line())
    test = lines.filter(is_test_line())
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("losses")).first()
    n, losses = int(stats["n"]), float(stats["losses"] or 0)
    if n == 0 or losses in (0.0, float(n)):
        # Nothing to learn from: every held-out line gets the training loss rate.
        rate = losses / n if n else 0.5
        return test.select("row_id", F.lit(rate).cast("double").alias("loss_probability"))
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"__{c}_idx", handleInvalid="keep")
        for c in LOSS_CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"__{c}_idx" for c in LOSS_CATEGORICAL],
        outputCols=[f"__{c}_vec" for c in LOSS_CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[*LOSS_NUMERIC, *[f"__{c}_vec" for c in LOSS_CATEGORICAL]],
        outputCol="__features",
        handleInvalid="keep",
    )
    model = GBTClassifier(
        featuresCol="__features", labelCol="label", maxIter=max_iter, maxDepth=5, seed=seed
    )
    features = Pipeline(stages=[*indexers, encoder, assembler]).fit(train)
    # Stored lines are far smaller than their features, so a file's worth would be too much for a task.
    spread = train.repartition(-(-n // LINES_PER_TASK))
    fitted = model.fit(features.transform(spread))
    return fitted.transform(features.transform(test)).select(
        "row_id", vector_to_array("probability")[1].alias("loss_probability")
    )


def rfm_kmeans_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    metrics = materialize(rfm_metrics(load_marketplace(spark, base_dir)))
    return rfm_kmeans_segments(metrics)


def loss_line_classifier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return loss_line_classifier(load_retail_star(spark, base_dir))
