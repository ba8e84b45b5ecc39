"""Trade ideas in the large: money at risk by day, and what other thresholds would have published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from optscreen.config import DEFAULT_AS_OF, ScreenParams, as_of_date
from optscreen.functions.parsing import utc_day
from optscreen.operators.reports import SPECS
from optscreen.operators.universe import filter_price_volume
from optscreen.plans.idea_jobs import settled_ideas, table_ideas
from optscreen.plans.screen import ScreenRun
from optscreen.sources.scratch import materialize

MIN_PRICES = (5, 10, 15, 25, 50, 100)
MIN_VOLUMES = (1000, 1500, 2500, 5000, 10000)
# Sums of money are exact, so they don't depend on the order of rows.
MONEY = "decimal(38,6)"


def most_to_lose() -> Column:
    """The most an idea can lose per share; null if a part is missing."""
    at_stake = F.when(F.col("report") == "CreditSpreadFile", F.col("width")).when(F.col("report") == "shortPuts", F.col("strike")).when(F.col("report") == "coveredCalls", F.col("stock_price"))
    return at_stake.cast(MONEY) - F.col("premium").cast(MONEY)


def open_risk(ideas: DataFrame, until) -> DataFrame:
    """``day, report, symbol, ideas, at_risk, day_share`` of the ideas open on each weekday up to the date ``until``.

    Each idea adds its risk on the day of capture and takes it back after its
    expiry. Running totals over those changes give every day's sum, so the cost
    grows with ideas and result rows, not with ideas times days.
    """
    opened = utc_day("captured_at")
    ideas = ideas.where(F.col("expiry_date") >= opened).withColumn("risk", F.coalesce(most_to_lose(), F.lit(0).cast(MONEY)))
    starts = ideas.select("report", "symbol", opened.alias("day"), F.lit(1).alias("n"), "risk")
    ends = ideas.select("report", "symbol", F.date_add("expiry_date", 1).alias("day"), F.lit(-1).alias("n"), (-F.col("risk")).alias("risk"))
    changes = starts.unionByName(ends).groupBy("report", "symbol", "day").agg(F.sum("n").alias("n"), F.sum(F.col("risk").cast("decimal(28,6)")).alias("risk"))
    # At most one change a day for each report and ticker.
    in_time = Window.partitionBy("report", "symbol").orderBy("day")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    spans = changes.select(
        "report", "symbol", F.col("day").alias("since"), F.least(F.date_sub(F.lead("day").over(in_time), 1), F.lit(until)).alias("until"),
        F.sum("n").over(so_far).alias("ideas"), F.sum("risk").over(so_far).alias("risk"),
    ).where("ideas > 0 and since <= until")
    days = spans.select(F.explode(F.sequence("since", "until")).alias("day"), "report", "symbol", "ideas", "risk").where(F.weekday("day") < 5)
    totals = days.groupBy("day").agg(F.sum("risk").alias("total"))
    share = F.when(F.col("total") != 0, F.col("risk").cast("double") / F.col("total").cast("double"))
    return days.join(totals, "day").select("day", "report", "symbol", "ideas", F.col("risk").cast("double").alias("at_risk"), share.alias("day_share"))


def open_risk_by_day(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Money at risk in the published ideas that are open, per weekday, report and ticker."""
    run = ScreenRun.load(spark, root, ScreenParams.at(as_of))
    return open_risk(materialize(table_ideas(run).where("published"), "published-ideas"), as_of_date(run.as_of))


def threshold_sweep(run: ScreenRun, min_prices: tuple[int, ...] = MIN_PRICES, min_volumes: tuple[int, ...] = MIN_VOLUMES) -> DataFrame:
    """How many expired ideas each pair of thresholds would have published, and how they ended.

    Per snapshot and ticker, the greatest volume at each least price tells which
    volume thresholds would have let the ticker through. So the lines are read
    once, and ideas are counted once per least price, whatever the number of pairs.
    """
    loosest = ScreenParams.at(run.as_of, min_price=min(min_prices), min_volume=min(min_volumes))
    lines = filter_price_volume(run.inputs.unusual_volume, loosest).join(run.side.select("symbol"), "symbol", "left_semi")
    peaks = lines.groupBy(F.col("scan_ts").alias("snap_ts"), "symbol").agg(*(F.max(F.when(F.col("price") >= p, F.col("volume"))).alias(f"at_{p}") for p in min_prices))
    peak = F.explode(F.array(*(F.struct(F.lit(p).alias("price"), F.col(f"at_{p}").alias("volume")) for p in min_prices)))
    passed = sum(F.when(F.col("peak.volume") > v, 1).otherwise(0) for v in min_volumes)
    ended = settled_ideas(run).join(peaks, ["snap_ts", "symbol"]).select("report", "profit", peak.alias("peak"))
    counts = ended.groupBy("report", F.col("peak.price").alias("min_price"), passed.alias("passed")).agg(
        F.count(F.lit(1)).alias("ideas"), F.count("profit").alias("settled"), F.count_if(F.col("profit") > 0).alias("won"), F.sum(F.col("profit").cast("decimal(28,4)")).alias("profit")
    )
    pairs = [(report, p, v, i) for report in SPECS for p in min_prices for i, v in enumerate(sorted(min_volumes))]
    pairs = run.spark.createDataFrame(pairs, "report string, min_price int, min_volume int, below int")
    found = pairs.join(counts, (pairs["report"] == counts["report"]) & (pairs["min_price"] == counts["min_price"]) & (F.col("passed") > F.col("below")), "left")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    mean = F.sum("profit").cast("double") / F.nullif(F.sum("settled"), F.lit(0))
    return found.groupBy(pairs["report"], pairs["min_price"], "min_volume").agg(total("ideas"), total("settled"), total("won"), mean.alias("mean_profit"))


def screen_threshold_sweep(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What 30 pairs of price and volume thresholds would have published of each report, and how it ended."""
    return threshold_sweep(ScreenRun.load(spark, root, ScreenParams.at(as_of)))
