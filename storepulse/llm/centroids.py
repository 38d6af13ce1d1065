"""Cluster vectors around centroids in whole numbers, with Spark's own array functions.

Vectors and centroids are integers, so every distance and every mean is exact and the
clusters do not depend on the order in which tasks add up.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.session import new_run_dir

# Components below this leave sums of squares within 63 bits; larger ones take decimals.
LONG_LIMIT = 1 << 27
# Components beyond this count as this: their distances have more than 38 digits.
LIMIT = 10 ** 17


def _nearest(centroids: list[list[int]], number: str) -> str:
    """SQL of the struct (distance, cluster) of the centroid nearest to ``v``; of equal ones, the first."""
    literal = ", ".join(f"array({', '.join(f'CAST({x} AS {number})' for x in c)})" for c in centroids)
    return (f"array_min(transform(array({literal}), (c, i) -> struct("
            f"aggregate(zip_with(v, c, (x, y) -> CAST((x - y) * (x - y) AS {number})), CAST(0 AS {number}), "
            f"(total, x) -> CAST(total + x AS {number})) AS distance, i AS cluster)))")


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64,
                    scale: int = 64) -> DataFrame:
    """Assign each row of ``vectors`` (vec_id, embedding) to one of ``clusters`` centroids.

    A component x becomes the whole part of ``scale`` * x.  The first centroids are the
    vectors with the smallest SHA-256 of ``1:<vec_id>``.  Each round moves a centroid to
    the mean of its vectors, rounded down; one without vectors stays.  Returns vec_id,
    cluster, distance (squared), cluster_inertia and inertia (sums of distances over the
    cluster and over all) and centroid_sha256.

    Vectors that are null, have another length or hold a null, infinite or not-a-number
    component are left out.  With fewer vectors than clusters, each is a centroid.
    Repeated rows are separate vectors; the hash of a null vec_id is that of ``1:``.
    Sums or distances above 63 bits are null.
    """
    spark = vectors.sparkSession
    path = new_run_dir(spark, "centroids")
    usable = (f"size(embedding) = {dimensions} AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) "
              "AND abs(x) < double('infinity'))")
    whole = f"floor(greatest(least({scale} * double(x), {LIMIT}D), -{LIMIT}D))"
    (vectors.where(usable).selectExpr("vec_id", f"transform(embedding, x -> {whole}) AS v").write.parquet(f"{path}/vectors"))
    stored = spark.read.parquet(f"{path}/vectors")
    largest = stored.agg(F.max(F.expr("greatest(array_max(v), -array_min(v))"))).first()[0]
    number = "bigint" if (largest or 0) < LONG_LIMIT else "decimal(38,0)"

    seeds = (stored.withColumn("hash", F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256))
             .orderBy("hash", "v").limit(clusters).collect())
    centroids = [list(r.v) for r in seeds]
    if not centroids:
        centroids = [[0] * dimensions]
    for _ in range(rounds):
        sums = (stored.select(F.expr(f"{_nearest(centroids, number)}.cluster").alias("cluster"), "v")
                .groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *[F.expr(f"sum(CAST(v[{i}] AS {number}))").alias(f"s{i}")
                                                                         for i in range(dimensions)]).collect())
        for r in sums:
            centroids[r.cluster] = [int(total) // r.n for total in r[2:]]

    (stored.select("vec_id", F.expr(_nearest(centroids, number)).alias("nearest"))
     .select("vec_id", "nearest.cluster", "nearest.distance").write.parquet(f"{path}/assigned"))
    assigned = spark.read.parquet(f"{path}/assigned")
    totals = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    inertia = sum(r.inertia for r in totals if r.inertia is not None)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    about = spark.createDataFrame([(r.cluster, r.inertia, inertia, digests[r.cluster]) for r in totals],
                                  "cluster int, cluster_inertia decimal(38,0), inertia decimal(38,0), centroid_sha256 string")
    return (assigned.join(F.broadcast(about), "cluster")  # one row for each cluster
            .selectExpr("vec_id", "cluster", "try_cast(distance AS bigint) AS distance",
                        "try_cast(cluster_inertia AS bigint) AS cluster_inertia", "try_cast(inertia AS bigint) AS inertia",
                        "centroid_sha256"))
