"""Line items: subtotals, per-parent sums and the computed-total views.

Sales and repairs share one header-and-lines shape; every function here works for both,
given the parent key. Sums are pre-aggregated per parent before any join. Sale lines are folded by
partial aggregation, however many a sale has; repair lines are first dealt by repair to drop
repeated deliveries, so all lines of one repair meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorledger.functions.columns import money_sum, subtotal
from motorledger.schema import SUM_MONEY
from motorledger.sources.tables import dealt


def with_subtotal(lines: DataFrame) -> DataFrame:
    """Each line plus subtotal = cantidad * precio_unit, exact, decimal(23,2)."""
    return lines.withColumn("subtotal", subtotal())


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Repair part lines delivered twice are one line: drop rows repeated whole. Dealt by repair,
    so that a later sum per repair needs no second shuffle."""
    return dealt(lines, "id_reparacion").distinct()


def line_sums(lines: DataFrame, parent_key: str) -> DataFrame:
    """(parent_key, lineas, suma): line count and exact sum of line amounts per parent."""
    return lines.groupBy(parent_key).agg(
        F.count(F.lit(1)).alias("lineas"),
        money_sum(subtotal()).alias("suma"),
    )


def headers_with_calc_total(headers: DataFrame, lines: DataFrame, parent_key: str) -> DataFrame:
    """Every header with total_calc, the sum of its lines; NULL when it has none.

    Lines of unknown parents drop out in the left join.
    """
    sums = line_sums(lines, parent_key).select(parent_key, F.col("suma").alias("total_calc"))
    return headers.join(sums, parent_key, "left")


def refreshed_totals(headers: DataFrame, lines: DataFrame, parent_key: str, affected: DataFrame, total_type) -> DataFrame:
    """(parent_key, total) of the affected parents only, re-summed from their lines (0 when none).
    Never adds a difference to the old total."""
    aff = affected.select(F.col(parent_key)).where(F.col(parent_key).isNotNull()).distinct()
    known = headers.select(parent_key).join(aff, parent_key, "left_semi")
    sums = line_sums(lines.join(aff, parent_key, "left_semi"), parent_key)
    return known.join(sums, parent_key, "left").select(parent_key, F.coalesce("suma", F.lit(0)).cast(total_type).alias("total"))


def with_new_totals(headers: DataFrame, refreshed: DataFrame, parent_key: str) -> DataFrame:
    """(parent_key, total) of every parent: the refreshed total where there is one, else the stored one."""
    new = refreshed.select(parent_key, F.col("total").alias("_new"))
    return headers.select(parent_key, "total").join(new, parent_key, "left").select(parent_key, F.coalesce("_new", "total").alias("total"))


def money0(c) -> F.Column:
    return F.coalesce(c, F.lit(0).cast(SUM_MONEY)).cast(SUM_MONEY)
