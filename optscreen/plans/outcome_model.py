"""A model of which trade ideas end in profit, learned from those that expired.

Features are what was known at capture: the idea's own terms and the prices of
its ticker in lines that had arrived on earlier days. The model is judged the way it is used:
fitted on ideas that expired before a day, it scores ideas captured later.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from optscreen.config import DEFAULT_AS_OF, ScreenParams, as_of_date
from optscreen.functions.parsing import nan_to_null, utc_day
from optscreen.operators.reports import SPECS
from optscreen.plans.idea_jobs import settled_ideas, table_ideas
from optscreen.plans.screen import ScreenRun
from optscreen.sources.scratch import materialize, scratch_path

# Days of earlier prices that an idea is compared with.
SPANS = {"week": 7, "month": 30, "always": 100_000}
MEASURES = ["room", "room_per_day", "premium_share", "premium_of_width", *(f"trend_{s}" for s in SPANS)]
VALIDATE_FROM = "2026-11-15"


def earlier_prices(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per wanted ``symbol`` and ``day``, the mean price over each span of days before it, by arrival of the lines."""
    priced = lines.select("line_id", "symbol", utc_day("ingested_at").alias("day"), nan_to_null("price").alias("price")).where("symbol is not null and price > 0")
    days = priced.dropDuplicates(["line_id"]).groupBy("symbol", "day").agg(F.sum("price").alias("total"), F.count(F.lit(1)).alias("n"))
    asked = wanted.where("symbol is not null and day is not null").distinct().withColumn("asked", F.lit(True))
    both = days.join(asked, ["symbol", "day"], "full").withColumn("_n", F.unix_date("day"))
    # One row per ticker and day.
    order = Window.partitionBy("symbol").orderBy("_n")
    means = {f"mean_{s}": F.sum("total").over(order.rangeBetween(-d, -1)) / F.sum("n").over(order.rangeBetween(-d, -1)) for s, d in SPANS.items()}
    return both.withColumns(means).where("asked").select("symbol", "day", *means)


def _bounded(value: Column) -> Column:
    """Unknown and endless values are neutral, extreme ones are cut."""
    return F.coalesce(F.greatest(F.least(nan_to_null(value), F.lit(5.0)), F.lit(-5.0)), F.lit(0.0))


def idea_features(ideas: DataFrame, lines: DataFrame) -> DataFrame:
    """``ideas`` with an array ``measures``, the same for each report but in places of its own.

    ``room`` is how far the stock may move against the idea before it loses;
    trends count as positive where they favour the idea.
    """
    day = utc_day("captured_at")
    history = earlier_prices(lines, ideas.select("symbol", day.alias("day"))).withColumnsRenamed({"symbol": "_symbol", "day": "_day"})
    known = ideas.join(history, (F.col("symbol") == F.col("_symbol")) & (day == F.col("_day")), "left").drop("_symbol", "_day")
    stock = F.when(F.col("stock_price") > 0, F.col("stock_price"))
    side = F.when((F.col("report") == "CreditSpreadFile") & (F.col("type") == "Call"), -1.0).otherwise(1.0)
    strike = F.coalesce("strike", "sell_strike")
    share = F.col("premium") / stock
    # A covered call loses once the stock falls by the premium; it also keeps what the stock gains up to the strike.
    room = F.when(F.col("report") == "coveredCalls", F.try_divide(strike, stock) - 1).otherwise(side * (1 - F.try_divide(strike, stock))) + share
    measures = {
        "room": room,
        "room_per_day": room / F.sqrt(F.greatest(F.datediff("expiry_date", day), F.lit(1))),
        "premium_share": share,
        "premium_of_width": F.try_divide("premium", "width"),
        **{f"trend_{s}": side * F.log(F.try_divide(stock, f"mean_{s}")) for s in SPANS},
    }
    values = [F.lit(1.0), *(_bounded(measures[m]) for m in MEASURES)]
    placed = [F.when(F.col("report") == name, v).otherwise(0.0) for name in SPECS for v in values]
    return known.select(*ideas.columns, *(v.alias(f"_f{i}") for i, v in enumerate(placed)))


def _fit(labelled: DataFrame) -> PipelineModel:
    columns = [c for c in labelled.columns if c.startswith("_f")]
    stages = [
        VectorAssembler(inputCols=columns, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(labelCol="won", maxIter=100, regParam=0.001),
    ]
    return Pipeline(stages=stages).fit(labelled)


def later_auc(labelled: DataFrame, day: str) -> float | None:
    """Area under the ROC curve on ideas captured from ``day`` on, of a model fitted on ideas that expired before; none if either has no ideas."""
    past, later = labelled.where(F.col("expiry_date") < day), labelled.where(utc_day("captured_at") >= day)
    if past.isEmpty() or later.isEmpty():
        return None
    return BinaryClassificationEvaluator(labelCol="won").evaluate(_fit(past).transform(later))


def idea_outcome_model(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, model_dir: str | None = None, validate_from: str = VALIDATE_FROM) -> DataFrame:
    """The probability that each open idea ends in profit.

    Stores the model and its measured quality under ``model_dir``. If no idea has
    expired with a known profit, nothing is learned and every probability is one half.
    """
    run = ScreenRun.load(spark, root, ScreenParams.at(as_of))
    lines = run.inputs.unusual_volume
    settled = settled_ideas(run).where("profit is not null").withColumn("won", (F.col("profit") > 0).cast("double"))
    labelled = materialize(idea_features(settled, lines), "settled-ideas")
    ideas = idea_features(table_ideas(run).where(F.col("expiry_date") > F.lit(as_of_date(run.as_of))), lines)
    columns = ["report", "page_id", "row_pos", "symbol", "expiry_date"]
    if labelled.isEmpty():
        return ideas.select(*columns, F.lit(0.5).alias("p_profit"))
    path = model_dir or scratch_path(spark, "outcome-model")
    quality = {"auc": later_auc(labelled, validate_from), "validated_from": validate_from, "ideas": labelled.count()}
    model = _fit(labelled)
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(quality),)], "quality string").write.mode("overwrite").text(f"{path}/quality")
    # Sums in another order change the last digits only.
    return model.transform(ideas).select(*columns, F.round(vector_to_array("probability")[1], 6).alias("p_profit"))
