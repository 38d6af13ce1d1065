"""Place rows in shards by descending a weighted tree of regions, racks and shards.

At each level every child draws an exponential number from a hash of the key and the
child's name, scaled by its weight, and the smallest draw wins.  A child's share is
its share of the weight.  When weights change, rows only move into subtrees that
gained weight or out of those that lost it; all others keep their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A region is a list of racks, a rack a list of (shard number, weight).
Tree = list[list[list[tuple[int, float]]]]


def even_tree(n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2) -> Tree:
    """Shards 0 to ``n_shards`` - 1 with equal weights, filled up rack by rack and region by region.

    Where the last region is full, one more shard opens a new region, so that no
    other subtree changes.
    """
    racks = [[(s, 1.0) for s in range(i, min(i + shards_per_rack, n_shards))]
             for i in range(0, n_shards, shards_per_rack)]
    return [racks[i:i + racks_per_region] for i in range(0, len(racks), racks_per_region)]


def _lookup(values: list, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def _winner(key: Column, above: list[Column], weights: list[Column]) -> Column:
    """Which child below the nodes ``above`` draws least; a null weight takes nothing."""
    draws = []
    for child, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, *above, F.lit(child)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.when(weight > 0, F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(child).alias("child"))))
    return F.coalesce((F.least(*draws) if len(draws) > 1 else draws[0])["child"], F.lit(0))


def with_shard(df: DataFrame, key: str, tree: Tree, column: str = "shard") -> DataFrame:
    """Add the shard of each row; rows with a null key all share one shard."""
    n_racks = max(len(racks) for racks in tree)
    n_shards = max(len(shards) for racks in tree for shards in racks)
    grid = [[(racks[i] if i < len(racks) else []) for i in range(n_racks)] for racks in tree]
    leaves = [shards[i] if i < len(shards) else (0, 0.0) for racks in grid for shards in racks for i in range(n_shards)]
    rack_weights = [float(sum(w for _, w in shards)) for racks in grid for shards in racks]
    k, region, rack, leaf = F.col(key), f"{column}_region", f"{column}_rack", f"{column}_leaf"
    df = df.withColumn(region, _winner(k, [], [F.lit(float(sum(w for shards in racks for _, w in shards)))
                                               for racks in grid]))
    df = df.withColumn(rack, _winner(k, [F.col(region)], [_lookup(rack_weights, F.col(region) * n_racks + i)
                                                          for i in range(n_racks)]))
    first = (F.col(region) * n_racks + F.col(rack)) * n_shards
    df = df.withColumn(leaf, first + _winner(k, [F.col(region), F.col(rack)], [
        _lookup([float(w) for _, w in leaves], first + i) for i in range(n_shards)]))
    return (df.withColumn(column, F.coalesce(_lookup([s for s, _ in leaves], F.col(leaf)), F.lit(0)))
            .drop(region, rack, leaf))


def with_slot(df: DataFrame, group: str, order: list[str], n_groups: int) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in many tasks for each group.

    A group is cut into chunks by a hash of the order columns.  Rows are numbered
    within their chunk, behind the rows of the chunks before it.  The table of chunk
    sizes has one row for each chunk, so its size is bounded and it is broadcast.
    """
    spark = df.sparkSession
    chunks = max(1, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // n_groups))
    df = df.withColumn("chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    sizes = df.groupBy(group, "chunk").agg(F.count(F.lit(1)).alias("rows"))
    before = sizes.selectExpr(
        group, "chunk", f"sum(rows) OVER (PARTITION BY {group} ORDER BY chunk) - rows AS rows_before")
    return (df.join(F.broadcast(before), [group, "chunk"])
            .withColumn("slot", F.expr(f"rows_before + row_number() OVER (PARTITION BY {group}, chunk "
                                       f"ORDER BY {', '.join(order)}) - 1").cast("long"))
            .drop("chunk", "rows_before"))


def shard_documents(docs: DataFrame, n_shards: int = 40, overhead_bytes: int = 16) -> DataFrame:
    """Place ``docs`` (doc_id, text) in ``n_shards`` equal shards, by doc_id alone.

    Returns doc_id, size (UTF-8 bytes of the text plus ``overhead_bytes``), text_crc32,
    law (``key``), shard, slot (place within the shard) and grown_shard, the shard
    once there is one more.  A null text counts as empty.  Rows with the same doc_id
    share a shard and have slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       (F.octet_length(text) + overhead_bytes).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    rows = with_shard(rows, "doc_id", even_tree(n_shards))
    rows = with_slot(rows, "shard", ["doc_id", "text_crc32", "size"], n_shards)
    return (with_shard(rows, "doc_id", even_tree(n_shards + 1), "grown_shard")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
