"""What became of trade ideas: activity after capture, and profit at expiry.

An idea is one row of a report table, on a page that does not fail. Its terms
are read from the page; what happened later comes from the unusual-volume lines
of its ticker.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optscreen.config import DEFAULT_AS_OF, ScreenParams, as_of_date
from optscreen.functions.parsing import parse_currency, parse_date_month_first, utc_day
from optscreen.operators.intervals import with_activity_between, with_last_price
from optscreen.operators.reports import SPECS, ReportSpec
from optscreen.plans.screen import ScreenRun
from optscreen.sources.scratch import materialize

# Money terms of an idea: name here -> column of the reports that quote it.
TERMS = {"stock_price": ("stock_price", "price"), "strike": ("strike",), "sell_strike": ("sell_strike",), "buy_strike": ("buy_strike",), "premium": ("premium",), "width": ("width",)}


def _ideas_of(run: ScreenRun, spec: ReportSpec) -> DataFrame:
    rows = run.rows(spec)
    kinds = {f.name: f.dataType for f in rows.schema.fields}

    def term(names: tuple[str, ...]) -> Column:
        found = [n for n in names if n in kinds]
        if not found:
            return F.lit(None).cast("double")
        return F.col(found[0]) if isinstance(kinds[found[0]], T.DoubleType) else parse_currency(found[0])

    expiry = utc_day("expiry") if isinstance(kinds["expiry"], T.TimestampType) else parse_date_month_first("expiry")
    option = F.col("type") if "type" in kinds else F.lit(None).cast("string")
    return rows.select("report", "page_id", "row_pos", "captured_at", "snap_ts", "symbol", expiry.alias("expiry_date"), option.alias("type"), *(term(n).alias(t) for t, n in TERMS.items()))


def table_ideas(run: ScreenRun) -> DataFrame:
    """Every idea of all reports with its terms, and whether its report publishes it (``published``). Stored once."""
    if "_ideas" not in run.__dict__:
        ideas = reduce(DataFrame.unionByName, [_ideas_of(run, spec) for spec in SPECS.values()])
        known = run.counts.select(F.col("scan_ts").alias("snap_ts"), "symbol", (F.col("universe_rows") > 0).alias("published"))
        joined = ideas.join(known, ["snap_ts", "symbol"], "left").withColumn("published", F.coalesce("published", F.lit(False)))
        run.__dict__["_ideas"] = materialize(joined.select(*ideas.columns, "published"), "ideas")
    return run.__dict__["_ideas"]


def profit(settle: str = "settle_price") -> Column:
    """Profit per share of an idea whose stock ends at ``settle``, rounded to four decimals; null if any part is missing.

    A short put keeps the premium less what the stock ends below the strike. A
    covered call also holds the stock, which is called away above the strike. A
    credit spread loses what the stock ends beyond the sold strike, up to the width.
    """
    s = F.col(settle)
    past = F.when(F.col("type") == "Put", F.col("sell_strike") - s).when(F.col("type") == "Call", s - F.col("sell_strike"))

    # greatest() and least() skip nulls, so a missing part has to be asked for.
    def known(value: Column, *parts: str) -> Column:
        return F.when(reduce(lambda a, b: a & b, [F.col(p).isNotNull() for p in (settle, "premium", *parts)]), value)

    put = known(F.col("premium") - F.greatest(F.col("strike") - s, F.lit(0.0)), "strike")
    call = known(F.col("premium") + F.least(s, F.col("strike")) - F.col("stock_price"), "strike", "stock_price")
    spread = known(F.when(past.isNotNull(), F.col("premium") - F.greatest(F.least(past, F.col("width")), F.lit(0.0))), "sell_strike", "width")
    return F.round(F.when(F.col("report") == "shortPuts", put).when(F.col("report") == "coveredCalls", call).when(F.col("report") == "CreditSpreadFile", spread), 4)


def settled_ideas(run: ScreenRun) -> DataFrame:
    """All ideas that expired by the run's date, with ``settle_price`` and ``profit``."""
    expired = table_ideas(run).where(F.col("expiry_date") <= F.lit(as_of_date(run.as_of)))
    return with_last_price(expired, run.inputs.unusual_volume, "captured_at", "expiry_date", "settle_price").withColumn("profit", profit())


def idea_backtest(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every expired idea settled at its ticker's last seen price, published or not."""
    run = ScreenRun.load(spark, root, ScreenParams.at(as_of))
    return settled_ideas(run).select("report", "page_id", "row_pos", "symbol", "expiry_date", "published", "settle_price", "profit")


def idea_followup_activity(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per published idea, its ticker's lines and volume after capture and until it expires."""
    run = ScreenRun.load(spark, root, ScreenParams.at(as_of))
    ideas = table_ideas(run).where("published").select("report", "page_id", "row_pos", "symbol", "expiry_date", "captured_at")
    return with_activity_between(ideas, run.inputs.unusual_volume, "captured_at", "expiry_date").drop("captured_at")
