"""A fraud score for every active order-day, learned from investigators' verdicts.

Features come only from the day's scored statistics (count, baseline, spread,
history length, z-score and two derived ratios), so every active order-day can
be scored.  Labels are the current verdicts: fraud 1, legitimate 0.  Quality is
the area under the ROC curve on labelled days held out in 5 folds split by
order, so no order is both trained and tested on.  The final model is trained on
all labels, saved with its feature list, and applied to every scored day.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daywatch.operators import reviews
from daywatch.plans import detector
from daywatch.plans.feed import ENTITY
from daywatch.runtime import job_dir, materialize, use_utc
from daywatch.sources.tables import read_table

FEATURES = [
    "txn_count",
    "mean_count",
    "std_count",
    "days_observed",
    "z_score",
    "abs_z",
    "log_ratio",
]
FOLDS = 5
SEED = 42


def day_features(scored: DataFrame) -> DataFrame:
    """Model inputs from the scored statistics of a day and its order."""
    ratio = F.log1p(F.col("txn_count")) - F.log1p(F.col("mean_count"))
    return scored.select(
        ENTITY,
        "transaction_date",
        *[F.col(c).cast("double").alias(c) for c in FEATURES[:5]],
        F.abs("z_score").alias("abs_z"),
        ratio.alias("log_ratio"),
    )


def labelled(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Features of reviewed days with a binary verdict, and each order's fold."""
    lab = reviews.binary_labels(labels)
    joined = features.join(
        lab.withColumnRenamed("service_date", "transaction_date"), [ENTITY, "transaction_date"]
    )
    fold = F.pmod(F.xxhash64(F.coalesce(F.col(ENTITY), F.lit(""))), F.lit(FOLDS))
    return joined.withColumn("fold", fold.cast("int")).withColumn("label", F.col("label").cast("double"))


def pipeline() -> Pipeline:
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep")
    scale = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    return Pipeline(stages=[assemble, scale, model])


def _score(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("fraud_score", vector_to_array("probability")[1])


def cross_validated_auc(train: DataFrame) -> dict:
    """Held-out area under the ROC curve, pooled over folds split by order.

    A fold whose days all have one verdict has no area of its own and is reported as None.
    So is one that leaves a single verdict to learn from; its days are not in the pooled figure."""
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="fraud_score")
    held_out = None
    per_fold = dict.fromkeys(range(FOLDS))
    for k in range(FOLDS):
        fit_on = train.where(F.col("fold") != k)
        test_on = train.where(F.col("fold") == k)
        if fit_on.select("label").distinct().count() < 2:
            continue
        scored = _score(pipeline().fit(fit_on), test_on).select("label", "fraud_score")
        if scored.select("label").distinct().count() == 2:
            per_fold[k] = evaluator.evaluate(scored)
        held_out = scored if held_out is None else held_out.unionByName(scored)
    pooled = evaluator.evaluate(held_out) if held_out is not None else None
    return {"pooled_auc": pooled, "fold_auc": per_fold, "labelled_days": train.count()}


def fraud_scores(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Score every active order-day; saves the model, its feature list and the
    held-out quality report next to the scores."""
    use_utc(spark)
    out = out or job_dir(spark, "fraud_day_classifier", data_dir)
    features = materialize(day_features(detector.order_daily_scores(spark, data_dir)))
    labels = reviews.latest_labels(read_table(spark, data_dir, "case_reviews"))
    train = materialize(labelled(features, labels))
    report = cross_validated_auc(train)
    model = pipeline().fit(train)
    model.write().overwrite().save(f"{out}/model")
    meta = {"features": FEATURES, "folds": FOLDS, "seed": SEED, **report}
    spark.createDataFrame([(json.dumps(meta, default=str),)], "report string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{out}/quality")
    return _score(model, features).select(ENTITY, "transaction_date", "fraud_score")
