"""Link near copies: all pairs of documents whose sets of word shingles are similar enough.

Two sets with a Jaccard similarity of at least t differ in at most ``size * (1 - t) / t``
shingles, for the size of either.  A parity sketch deals the shingles of a set over more
blocks than that by their hash and keeps the XOR of each block.  A shingle that only one
of two sets has changes one block, so the number of blocks that differ is a lower bound
of the difference, and a similar pair agrees in some blocks.  Documents are joined on
single blocks within a band of sizes, pairs that agree in too few blocks are dropped,
and the remaining ones are verified on the shingles themselves.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.batches import broadcast_if_small, map_rows
from storepulse.llm.components import connected_components
from storepulse.session import new_run_dir

BAND_RATIO = 1.7   # sizes in one band differ by this factor at most; it gives about the fewest blocks
SPARE = 1.25       # blocks for each possible difference: what is spare tells chance from similarity
FALLBACK = 63      # band number of single shingles, for sets that leave too many blocks empty
CROWDED = 8        # documents on a block from which on it is not expanded into all pairs at once

_PRIME = 0x9E3779B97F4A7C55
_BYTES = np.random.RandomState(17).randint(1, 1 << 62, 256).astype(np.uint64)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_PRIME, -1, 1 << 64)
    bases = np.tile(np.array([[_PRIME], [inverse]], np.uint64), length)
    bases[:, 0] = 1
    up, down = np.multiply.accumulate(bases, axis=1)
    return up, down


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread each number over all 64 bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def shingles(text: str | None, length: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``length`` words, or of all words if there are fewer.

    Words are parted by ASCII white space and lower-cased for A-Z.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    up, down = _powers(1 << max(16, (len(data) - 1).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[:len(data)], out=total[1:])
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - length + 1)
    first, last = starts[:n], ends[min(length, len(words)) - 1:]
    return np.unique(_mix((total[last] - total[first]) * down[first]))


def band_start(band: int) -> int:
    return math.ceil(4 * BAND_RATIO ** band)


def sketches(hashes: np.ndarray, similarity: float) -> list[tuple[int, int, np.ndarray]]:
    """(band, spare, keys) for a set of shingles: the keys of its blocks in each band where it may meet partners.

    ``spare`` is how many keys it shares with any similar set of that band at least.
    """
    n = len(hashes)
    allowed = (1 - similarity) / similarity
    if n * allowed < 1:  # only an equal set is similar enough
        return [(FALLBACK - 1, 1, _keys(np.bitwise_xor.reduce(hashes, keepdims=True), FALLBACK - 1))] if n else []
    band = 0
    while band_start(band + 1) <= n:
        band += 1
    out, crowded = [], False
    for b in (band, band - 1) if band and n * similarity <= band_start(band) else (band,):
        blocks = math.ceil(SPARE * allowed * band_start(b + 1)) + 2
        at = ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)  # sorted, as the hashes are
        begins = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        spare = len(begins) - math.floor(n * allowed + 1e-9)
        crowded |= spare < 1
        out.append((b, max(spare, 1), _keys(np.bitwise_xor.reduceat(hashes, begins) + _mix(at[begins]), b)))
    if crowded:
        # Both sets of a pair that shares no filled block are like this.  They share one of their first shingles.
        out.append((FALLBACK, 1, _keys(hashes[:n - math.ceil(similarity * n - 1e-9) + 1], FALLBACK)))
    return out


def _keys(values: np.ndarray, band: int) -> np.ndarray:
    """Numbers that keep the band in their last six bits."""
    return np.unique((_mix(values + np.uint64(band)) & ~np.uint64(63)) | np.uint64(band)).view(np.int64)


def _linked(pairs: DataFrame, docs: DataFrame, folder: str, length: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingles are similar enough."""
    spark = docs.sparkSession
    pairs.distinct().write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    pairs.selectExpr("explode(array(a, b)) AS doc_id").distinct().write.parquet(f"{folder}/ids")
    sets = map_rows(docs.select("doc_id", "text")
                    .join(broadcast_if_small(spark.read.parquet(f"{folder}/ids")), "doc_id", "left_semi"),
                    lambda: lambda doc_id, text: [(doc_id, shingles(text, length).view(np.int64))],
                    "doc_id long, shingles array<long>", rows_per_batch=200)
    sets.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    return (pairs.join(sets.selectExpr("doc_id AS a", "shingles AS x"), "a")
            .join(sets.selectExpr("doc_id AS b", "shingles AS y"), "b")
            .withColumn("common", F.size(F.array_intersect("x", "y")))
            .where(F.expr(f"100L * common >= {percent}L * (size(x) + size(y) - common)")).select("a", "b"))


def _rarest_shingles(docs: DataFrame, stored, length: int, similarity: float) -> DataFrame:
    """(key, doc_id, size, place, early): enough of the rarest shingles of each document that similar ones share one of them.

    The smaller document of a similar pair shares more of its own: for it the first of these,
    marked ``early``, are enough.  So documents that only share a long passage do not meet on it.
    """
    sets = map_rows(docs, lambda: lambda doc_id, text, version: [(doc_id, version, shingles(text, length).view(np.int64))],
                    "doc_id long, version long, keys array<long>", rows_per_batch=200)
    each = stored(sets.select("doc_id", "version", F.size("keys").alias("size"), F.explode("keys").alias("key")), "shingles")
    shared = stored(each.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1"), "shared")
    # Shingles of one document only come first, but lead to no other.
    return (each.join(shared, "key")
            .withColumn("place", F.expr("size - count(*) OVER (PARTITION BY doc_id, version) + row_number() OVER "
                                        "(PARTITION BY doc_id, version ORDER BY holders, key)"))
            .where(F.expr(f"place <= size - ceil({similarity}D * size - 1e-9D) + 1"))
            .withColumn("early", F.expr(f"place <= size - ceil({2 * similarity / (1 + similarity)}D * size - 1e-9D) + 1"))
            .select("key", "doc_id", "size", "place", "early"))


def without_repeats(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """One row of ``docs`` for each doc_id and text; ``repeated`` has the doc_id of all that have several rows.

    Only the rows of those are shuffled.
    """
    if not repeated.limit(1).count():
        return docs
    ids = broadcast_if_small(repeated)
    return docs.join(ids, "doc_id", "left_anti").unionByName(
        docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


NAMELESS = 1 << 62  # from here on, numbers stand for documents without an id


def document_number() -> Column:
    """The doc_id of a row of (doc_id, text); without one, a large number that depends on the text alone."""
    made_up = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 2).bitwiseOR(F.lit(NAMELESS))
    return F.coalesce(F.col("doc_id").cast("long"), made_up)


def link_near_copies(docs: DataFrame, percent: int = 80, length: int = 5) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Documents link if the Jaccard similarity of their sets of ``length``-word shingles
    is at least ``percent`` hundredths.  component_id is the smallest doc_id that links
    lead to, itself included.  Texts without words have no shingles and no links.
    Rows that repeat a doc_id are versions of one document and share its links.  A row
    without a doc_id is a document of its own, one with all such rows of the same text.  It
    comes back with a null doc_id, and with a null component_id if no document with an id is
    in its group.  (Ids are taken to be below 2**62; a caller can number rows by
    ``document_number`` first to tell them apart.)

    No link between different texts is lost, however many documents share a passage or
    are copies of each other.  Equal texts are one document in all steps.  Blocks that
    more than ``CROWDED`` documents have are ignored for documents that must share others
    too with anything similar.  The rest meets on its rarest shingles.  Where many share
    one, each is compared with the first and the last of them, and then only those with
    each other that this leaves in different components.
    """
    spark, similarity = docs.sparkSession, percent / 100
    folder = new_run_dir(spark, "near-copies")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    nameless = docs.where("doc_id IS NULL").limit(1).count() > 0
    docs = docs.select(document_number().alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    version = F.xxhash64("text").alias("version")  # tells the texts of one doc_id apart
    digests = stored(docs.select("doc_id", version, F.unhex(F.md5("text")).alias("digest")), "digests")
    repeated = stored(digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
                      .where("n > 1").drop("n"), "repeated")
    members = stored(digests.join(repeated, "digest", "left")
                     .select("doc_id", "version", F.coalesce("first", "doc_id").alias("first")), "members")
    several_rows = stored(members.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"),
                          "several-rows")
    copies = members.where("doc_id <> first").select("doc_id", "version").distinct()
    distinct = (without_repeats(docs, several_rows).select("doc_id", "text", version)
                .join(broadcast_if_small(stored(copies, "copies")), ["doc_id", "version"], "left_anti")
                .select("doc_id", "text", "version"))

    def sketch(doc_id, text, version):
        hashes = shingles(text, length)
        yield doc_id, version, len(hashes), [(band, spare, keys) for band, spare, keys in sketches(hashes, similarity)]

    sketched = stored(map_rows(distinct, lambda: sketch, "doc_id long, version long, n_shingles long, "
                               "sketches array<struct<band:int,spare:int,keys:array<long>>>", 200), "sketches")
    counted = members.join(sketched.selectExpr("doc_id AS first", "version", "n_shingles"), ["first", "version"])
    bands = sketched.select("doc_id", F.inline("sketches"))
    found = stored(bands.select("doc_id", F.explode("keys").alias("key")).groupBy("key")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                   .where("a < b"), "keys")

    # All documents on keys that more than two share.
    several = broadcast_if_small(stored(found.where("n > 2").select("key", "n"), "several"))
    rows = stored(bands.select("doc_id", "band", "spare", F.explode("keys").alias("key")).join(several, "key"), "rows")
    crowds = (rows.where(F.col("n") > CROWDED).groupBy("doc_id", "band").agg(F.count(F.lit(1)).alias("crowds")))
    spares = bands.select("doc_id", "band", "spare").join(crowds, ["doc_id", "band"], "left").na.fill(0, ["crowds"])
    few = rows.where(F.col("n") <= CROWDED).select("key", "band", "doc_id")
    agreeing = (few.select("key", "band", F.col("doc_id").alias("a"))
                .join(few.select("key", F.col("doc_id").alias("b")), "key").where("a < b").select("a", "b", "band")
                .union(found.where("n = 2").select("a", "b", (F.col("key").bitwiseAND(63)).cast("int").alias("band")))
                .groupBy("a", "b", "band").agg(F.count(F.lit(1)).alias("agree")))
    sides = [spares.select(F.col("doc_id").alias(s), "band", F.col("spare").alias(f"spare_{s}"),
                           F.col("crowds").alias(f"crowds_{s}")) for s in "ab"]
    likely = (agreeing.join(sides[0], ["a", "band"]).join(sides[1], ["b", "band"])
              .where("agree + least(crowds_a, crowds_b) >= greatest(spare_a, spare_b)").select("a", "b"))
    # Documents that may share nothing but crowded blocks with a similar one meet on their rarest shingles.
    crowded = stored(spares.where("crowds >= spare").select("doc_id").distinct(), "crowded")
    rare = stored(_rarest_shingles(distinct.join(broadcast_if_small(crowded), "doc_id", "left_semi"), stored,
                                   length, similarity), "rare")
    meeting = stored(rare.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                             F.max("early").alias("any")).where("n > 1 AND any").drop("any"), "meeting")
    rare = stored(rare.join(meeting, "key"), "rare-meeting")
    # The first shingle that two sets share leaves room for the rest of what they must have in common.
    alike = ("(x.size < y.size OR x.size = y.size AND x.doc_id < y.doc_id) AND 1 + least(x.size - x.place, y.size - y.place) >= "
             f"{percent}D / {100 + percent} * (x.size + y.size) - 1e-6D")
    ends = [F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")]
    groups = rare.where(F.col("n") <= CROWDED)
    within = groups.where("early").alias("x").join(groups.alias("y"), "key").where(alike).select(*ends)
    crowds_of = rare.where(F.col("n") > CROWDED)
    to_ends = (crowds_of.select(F.explode(F.array("low", "high")).alias("end"), "doc_id").where("end <> doc_id")
               .select(F.least("end", "doc_id").alias("a"), F.greatest("end", "doc_id").alias("b")))
    links = _linked(likely.union(within).union(to_ends), distinct, f"{folder}/1", length, percent)
    if several_rows.limit(1).count():  # a document with several texts links what each of them is a copy of
        links = links.union(counted.where("doc_id <> first AND n_shingles > 0").join(several_rows, "doc_id", "left_semi")
                            .select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct())
    links = stored(links, "links-1")
    labels = connected_components(links)
    # What crowds still hold in more than one component.
    placed = (crowds_of.join(labels, crowds_of.doc_id == labels.id, "left")
              .select("key", "doc_id", "size", "place", "early", F.coalesce("component", "doc_id").alias("component")))
    open_keys = (placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
                 .where("least < most").select("key"))
    apart = placed.join(open_keys, "key", "left_semi")
    apart = stored(apart, "apart")
    if apart.limit(1).count():
        across = (apart.where("early").alias("x").join(apart.alias("y"), "key")
                  .where(f"x.component <> y.component AND {alike}").select(*ends))
        more = stored(_linked(across, distinct, f"{folder}/2", length, percent), "links-2")
        if more.limit(1).count():
            labels = connected_components(links.union(more))
    named = (counted.withColumn("id", F.expr("if(n_shingles = 0, doc_id, first)")).join(labels, "id", "left")
             .select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id")))
    return named.selectExpr(*[f"if({c} >= {NAMELESS}, NULL, {c}) AS {c}" if nameless and c != "n_shingles" else c
                              for c in named.columns])
