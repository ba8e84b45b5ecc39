"""A liquidity-tier model learned from unusual-volume activity.

Labels come from the liquidity list (tier 1 or 2; tickers listed with two
different tiers are left unlabelled). Features are per-ticker activity
aggregates over de-duplicated lines, computed with one grouped aggregate.
A logistic regression (Spark ML) is scored with 5-fold cross-validation by
ticker; the model and its fold quality are stored, and every ticker seen in
the screen is scored, listed or not.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optscreen.functions.parsing import utc_day
from optscreen.plans.activity_jobs import dedup_lines
from optscreen.sources.scratch import materialize, scratch_path
from optscreen.sources.tables import read_table

FEATURES = [
    "log_lines",
    "log_total_volume",
    "log_mean_volume",
    "log_max_volume",
    "mean_multiple",
    "max_multiple",
    "call_share",
    "log_days",
    "log_snapshots",
    "mean_price",
    "log_mean_price",
    "mismatch_share",
]


def activity_features(uv: DataFrame) -> DataFrame:
    """One row per non-null ticker with the activity features."""
    lines = dedup_lines(uv).where(F.col("symbol").isNotNull())
    agg = lines.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("volume").alias("total_volume"),
        F.avg("volume").alias("mean_volume"),
        F.max("volume").alias("max_volume"),
        F.avg("multiple").alias("mean_multiple"),
        F.max("multiple").alias("max_multiple"),
        F.avg(F.when(F.col("type") == "Call", 1.0).otherwise(0.0)).alias("call_share"),
        F.countDistinct(utc_day("scan_ts")).alias("days"),
        F.countDistinct("scan_ts").alias("snapshots"),
        F.avg(F.when(~F.isnan("price"), F.col("price"))).alias("mean_price"),
        F.avg(
            F.when(
                ((F.col("type") == "Call") & (F.col("sizzle_type") == "Puts"))
                | ((F.col("type") == "Put") & (F.col("sizzle_type") == "Calls")),
                1.0,
            ).otherwise(0.0)
        ).alias("mismatch_share"),
    )

    def lg(c: str):
        return F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0)))

    return agg.select(
        "symbol",
        lg("lines").alias("log_lines"),
        lg("total_volume").alias("log_total_volume"),
        lg("mean_volume").alias("log_mean_volume"),
        lg("max_volume").alias("log_max_volume"),
        F.coalesce("mean_multiple", F.lit(0.0)).cast("double").alias("mean_multiple"),
        F.coalesce("max_multiple", F.lit(0)).cast("double").alias("max_multiple"),
        F.col("call_share").cast("double"),
        lg("days").alias("log_days"),
        lg("snapshots").alias("log_snapshots"),
        F.coalesce("mean_price", F.lit(0.0)).cast("double").alias("mean_price"),
        lg("mean_price").alias("log_mean_price"),
        F.col("mismatch_share").cast("double"),
    )


def tier_labels(liquidity: DataFrame) -> DataFrame:
    """``(symbol, label)``: 1.0 for tier 1, 0.0 for tier 2; conflicting tickers dropped."""
    return (
        liquidity.where(F.col("symbol").isNotNull() & F.col("liquidity").isin(1, 2))
        .groupBy("symbol")
        .agg(F.min("liquidity").alias("lo"), F.max("liquidity").alias("hi"))
        .where(F.col("lo") == F.col("hi"))
        .select("symbol", F.when(F.col("lo") == 1, 1.0).otherwise(0.0).alias("label"))
    )


def _pipeline(seed: int) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )


def cross_validated_auc(data: DataFrame, folds: int = 5, seed: int = 7) -> float:
    """Area under ROC of fold-out scores, folds split by ticker hash."""
    fold = F.pmod(F.xxhash64("symbol", F.lit(seed)), F.lit(folds))
    data = data.withColumn("_fold", fold)
    scored = None
    for k in range(folds):
        model = _pipeline(seed).fit(data.where(F.col("_fold") != k))
        part = model.transform(data.where(F.col("_fold") == k)).select("label", "rawPrediction")
        scored = part if scored is None else scored.unionByName(part)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def liquidity_tier_model(spark: SparkSession, root: str, seed: int = 7, model_dir: str | None = None) -> DataFrame:
    """Score every screened ticker's probability of being tier 1."""
    uv = read_table(spark, root, "unusual_volume")
    liq = read_table(spark, root, "liquidity")
    feats = materialize(activity_features(uv), "tier-features")
    labelled = feats.join(tier_labels(liq), "symbol", "inner")
    auc = cross_validated_auc(labelled, 5, seed)
    model = _pipeline(seed).fit(labelled)
    path = model_dir or scratch_path(spark, "tier-model")
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(json.dumps({"cv_auc": auc, "folds": 5, "seed": seed}),)], "quality string").write.mode(
        "overwrite"
    ).text(f"{path}/quality")
    scored = model.transform(feats.join(tier_labels(liq), "symbol", "left"))
    p1 = vector_to_array("probability")[1]
    return scored.select(
        "symbol",
        F.col("label").isNotNull().alias("labelled"),
        p1.alias("p_tier1"),
        F.when(p1 >= 0.5, 1).otherwise(2).cast("int").alias("predicted"),
    )
