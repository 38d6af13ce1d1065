"""Groups of tills that share coupon codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.session import shared_dir


def smallest_connected(links: DataFrame) -> DataFrame:
    """(node, first) for every node of ``links`` (node, hub): the smallest node that shared hubs lead to.

    Each round a hub takes the smallest label of its nodes, and a node the smallest of its
    hubs; then every label is replaced by the label of the node it names, which doubles the
    distance that labels have come.  Rounds end when none changes.  Labels are reduced in
    the tasks before they are shuffled, so neither a busy node nor a busy hub gathers rows.
    """
    shared_dir(links.sparkSession)
    links = links.select("node", "hub").distinct().checkpoint()
    labels = links.select("node", F.col("node").alias("first")).distinct()
    while True:
        hubs = links.join(labels, "node").groupBy("hub").agg(F.min("first").alias("first"))
        nearer = links.join(hubs, "hub").groupBy("node").agg(F.min("first").alias("nearer")).checkpoint()
        named = nearer.select(F.col("node").alias("nearer"), F.col("nearer").alias("further"))
        updated = (nearer.join(named, "nearer", "left").join(labels, "node")
                   .select("node", F.coalesce("further", "nearer").alias("next"), "first").checkpoint())
        labels = updated.select("node", F.col("next").alias("first"))
        if not updated.where("next <> first").limit(1).count():
            return labels


def coupon_sharing_tills(coupons: DataFrame, bills_head: DataFrame) -> DataFrame:
    """Tills at which a coupon code was redeemed that was also redeemed at another till, with their group.

    A till is a store with a till number; a coupon's till is that of its receipt.  Tills
    that share a code are in one group, and so are all that such links lead to.
    """
    tills = bills_head.where("store_id IS NOT NULL").selectExpr("bill_id", "struct(store_id, pos_no) AS till").distinct()
    used = coupons.select("coupon_id", "bill_id").distinct().join(tills, "bill_id").select("coupon_id", "till").distinct()
    shared = used.groupBy("coupon_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("coupon_id")
    shared_dir(coupons.sparkSession)
    links = used.join(shared, "coupon_id").select(F.col("till").alias("node"), F.col("coupon_id").alias("hub")).checkpoint()
    groups = smallest_connected(links)
    sizes = groups.groupBy("first").agg(F.count(F.lit(1)).alias("group_tills"))
    codes = links.groupBy("node").agg(F.count(F.lit(1)).alias("shared_codes"))
    return (groups.join(sizes, "first").join(codes, "node")
            .select("node.store_id", "node.pos_no", F.col("first.store_id").alias("group_store_id"),
                    F.col("first.pos_no").alias("group_pos_no"), "group_tills", "shared_codes"))


# --- DuckDB twin ------------------------------------------------------------------------------

COUPON_SHARING_TILLS_SQL = """
WITH RECURSIVE u AS (SELECT DISTINCT c.coupon_id, {{'s': h.store_id, 'p': h.pos_no}} AS till FROM coupons c
      JOIN bills_head h ON h.bill_id = c.bill_id WHERE h.store_id IS NOT NULL),
e AS (SELECT a.till AS a, b.till AS b, a.coupon_id FROM u a JOIN u b ON a.coupon_id = b.coupon_id AND a.till <> b.till),
reach(a, b) AS (SELECT DISTINCT a, a FROM e UNION SELECT r.a, e.b FROM reach r JOIN e ON e.a = r.b),
g AS (SELECT a, min(b) AS first, count(*) AS n FROM reach GROUP BY a)
SELECT g.a.s AS store_id, g.a.p AS pos_no, g.first.s AS group_store_id, g.first.p AS group_pos_no, g.n AS group_tills,
       (SELECT count(DISTINCT coupon_id) FROM e WHERE e.a = g.a) AS shared_codes
FROM g"""
