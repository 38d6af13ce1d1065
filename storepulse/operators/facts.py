"""Clean views of the fact tables: repeats removed, receipts tied to their store and day.

Source extracts repeat some rows verbatim.  Receipt headers repeat whole rows
(rows with equal ``bill_id`` are copies) and receipt lines repeat whole rows
(rows with equal ``bill_id, line_no`` are copies), so those two are reduced by
their key.  Coupons and counter readings have no such key and are reduced on
all columns.

Everything receipt-shaped is keyed by ``bill_id``: lines join receipts on
``bill_id`` (either broadcasting a small receipt set and filtering lines
map-side, or shuffling both by ``bill_id``), and the de-duplication and
per-receipt roll-ups that follow reuse that partitioning without another
exchange.  Receipt headers are de-duplicated with map-side partial
aggregation before any shuffle, so even a header copied a great many times
is collapsed inside each task.  A receipt with a very large number of lines
is a skewed join key; adaptive execution splits it.  ``distinct()`` over whole
rows is used rather than ``dropDuplicates(key)``: both are exact here, and
grouping on all columns keeps Spark on its hash aggregate instead of a
sort-based one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike, in_range

LINE_COLS = ["bill_id", "line_no", "product_id", "qty", "price", "amount"]

# Receipts, with the lines and coupons that are joined to them, for one task of a large extract.
RECEIPTS_PER_TASK = 100_000
# Up to this many such tasks, Spark chooses the number of tasks itself.
FEW_TASKS = 10


def task_count(heads: DataFrame) -> int:
    """How many tasks of bounded size these receipts need with all that is joined to them; 0 if they are few."""
    tasks = -(-heads.count() // RECEIPTS_PER_TASK)
    return 0 if tasks <= FEW_TASKS else max(tasks, int(heads.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dealt(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` into ``tasks`` tasks; with 0 tasks, as Spark deals them itself."""
    return rows.repartition(tasks, *keys) if tasks else rows


def distinct_heads(heads: DataFrame) -> DataFrame:
    """Distinct rows of receipt headers, dealt by ``bill_id`` into tasks of bounded size if there are many.

    Everything joined to them on ``bill_id`` is dealt the same way.  Left to itself, Spark
    sizes tasks by compressed bytes: receipts compress so well that a task of 64 MB needs
    gigabytes of memory, and a fixed number of tasks grows with the extract.
    """
    tasks = task_count(heads)
    return dealt(dealt(heads, tasks, *heads.columns).distinct(), tasks, "bill_id")


def distinct_receipts(bills_head: DataFrame) -> DataFrame:
    """One header per ``bill_id`` (repeats are identical copies, so whole-row distinct is exact)."""
    return bills_head.distinct()


def receipts(bills_head: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Receipts of stores with calday in ``[start, end]``: ``bill_id, store_id, mart_date``.

    Headers without a store code are left out: they cannot be attributed.
    """
    return distinct_heads(bills_head
                          .where(in_range(F.col("calday"), start, end) & F.col("store_id").isNotNull())
                          .select("bill_id", "store_id", F.col("calday").alias("mart_date")))


def store_lines(bills_item: DataFrame, receipts_df: DataFrame) -> DataFrame:
    """Distinct lines of the given receipts, each with its receipt's store and day.

    A line's own calday plays no part: it belongs to its receipt's day.
    Lines of unknown receipts drop out.
    """
    return (bills_item.select(*LINE_COLS)
            .join(receipts_df, "bill_id")
            .distinct())


def line_prices(lines: DataFrame) -> DataFrame:
    """Highest unit price per (bill_id, product_id) of the given lines.

    Repeated lines cannot change a maximum, so raw or de-duplicated lines
    give the same answer.
    """
    return (lines.groupBy("bill_id", "product_id")
            .agg(F.max("price").alias("unit_price"), F.lit(True).alias("on_receipt")))


def distinct_coupons(coupons: DataFrame) -> DataFrame:
    return coupons.dropDuplicates()


def distinct_traffic(traffic: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Counter readings dated in range, each identical reading once (copies collapse map-side)."""
    return traffic.where(in_range(F.col("date"), start, end)).dropDuplicates()


# --- DuckDB twins -----------------------------------------------------------

def sql_receipts(start: str = "{start}", end: str = "{end}") -> str:
    return (f"receipts AS (SELECT DISTINCT bill_id, store_id, calday AS mart_date FROM bills_head "
            f"WHERE store_id IS NOT NULL AND calday BETWEEN DATE '{start}' AND DATE '{end}')")


STORE_LINES_SQL = (
    "store_lines AS (SELECT l.bill_id, l.line_no, l.product_id, l.qty, l.price, l.amount, "
    "r.store_id, r.mart_date FROM (SELECT DISTINCT bill_id, line_no, product_id, qty, price, amount "
    "FROM bills_item) l JOIN receipts r ON l.bill_id = r.bill_id)"
)
