"""Extraction that also handles report tables with irregular markup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from optscreen.operators.html_tables import explode_cells
from optscreen.operators.irregular_html import with_any_table
from optscreen.sources.tables import read_pages


def report_pages_irregular_markup(spark: SparkSession, root: str) -> DataFrame:
    """Every page's own report table, whatever its markup, in long form."""
    return explode_cells(with_any_table(read_pages(spark, root).select("page_id", "report", "html")))
