"""Rounded ratios and the five store KPIs.

Every KPI is a ratio of sums, never a mean of ratios.  Division runs in
decimal arithmetic with 16-18 fractional digits before the final rounding,
so ties such as 28.75 round half away from zero exactly as written instead
of drifting the way binary doubles do.  A zero (or null) denominator gives
null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,18)"


def rounded_ratio(num: Column, den: Column, scale: int) -> Column:
    """``round(num / den, scale)``, half away from zero; null when ``den`` is 0."""
    return F.round(F.try_divide(num.cast(WIDE), den), scale).cast(f"decimal(38,{scale})")


def percent(num: Column, den: Column, scale: int) -> Column:
    """``100 * num / den`` rounded to ``scale`` places; null when ``den`` is 0."""
    return rounded_ratio(num * F.lit(100), den, scale)


def ratio_expr(num: str, den: str, scale: int) -> str:
    """Spark SQL text of :func:`rounded_ratio` (one parse instead of many column calls)."""
    return f"CAST(round(try_divide(CAST({num} AS {WIDE}), {den}), {scale}) AS decimal(38,{scale}))"


def kpi_exprs() -> list[str]:
    """The five KPIs over columns of summed measures, as Spark SQL select items in report order."""
    return [
        ratio_expr("promo_items * 100", "items_sold", 1) + " AS promo_share_pct",
        ratio_expr("items_sold", "bills", 2) + " AS avg_items_per_bill",
        ratio_expr("bills * 100", "visitors", 2) + " AS conversion_pct",
        ratio_expr("turnover", "bills", 1) + " AS avg_bill",
        ratio_expr("turnover", "visitors", 1) + " AS revenue_per_visitor",
    ]


def kpi_columns() -> list[Column]:
    """The five KPIs as columns, from columns of already summed measures."""
    return [F.expr(e) for e in kpi_exprs()]


# ---------------------------------------------------------------------------
# DuckDB twins, used by the tests as an independent statement of each query.
# DuckDB divides decimals in double precision, so the exact rounding is done
# in 128-bit integers: q = (2|A| + |B|) div 2|B|, signed, then scaled down.


def sql_ratio(num: str, den: str, scale: int, num_scale: int = 0, den_scale: int = 0) -> str:
    """SQL for ``round(num / den, scale)`` half away from zero, NULL on a zero denominator.

    ``num_scale`` / ``den_scale`` are the decimal places of the operands
    (2 for money, 0 for counts).
    """
    a = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {10 ** (den_scale + scale)})"
    b = f"(CAST(({den}) * {10 ** den_scale} AS HUGEINT) * {10 ** num_scale})"
    unit = "0." + "0" * (scale - 1) + "1"
    q = (f"(CASE WHEN ({a} < 0) <> ({b} < 0) THEN -1 ELSE 1 END) * "
         f"((2 * abs({a}) + abs({b})) // (2 * abs({b})))")
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
            f"ELSE CAST(CAST({q} AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL({scale + 1},{scale})) "
            f"AS DECIMAL(38,{scale})) END)")


def sql_percent(num: str, den: str, scale: int, num_scale: int = 0, den_scale: int = 0) -> str:
    return sql_ratio(f"100 * ({num})", den, scale, num_scale, den_scale)


def sql_kpis(turnover: str = "turnover", items_sold: str = "items_sold", bills: str = "bills",
             visitors: str = "visitors", promo_items: str = "promo_items") -> str:
    """SQL select-list fragment with the five KPIs over summed measures."""
    return ",\n  ".join([
        sql_percent(promo_items, items_sold, 1) + " AS promo_share_pct",
        sql_ratio(items_sold, bills, 2) + " AS avg_items_per_bill",
        sql_percent(bills, visitors, 2) + " AS conversion_pct",
        sql_ratio(turnover, bills, 1, num_scale=2) + " AS avg_bill",
        sql_ratio(turnover, visitors, 1, num_scale=2) + " AS revenue_per_visitor",
    ])
