"""Document fingerprints from the terms that tell documents apart (I-Match).

Very common terms say nothing of a document and very rare ones are mostly noise, so a
fingerprint only uses terms within a band of inverse document frequency.  The distinct
terms of a text are sorted and hashed once for each of several random subsets of this
lexicon.  An edit changes the hash only where it touches a subset, so the share of equal
hashes is a likeness.  All of it runs as Spark SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_SUBSETS = 16
LEXICON_BITS = 1 << 20


def terms_of(text: Column) -> Column:
    """Hashes of the distinct terms of a text: runs of letters and digits, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, idf_from: float = 2.5, idf_to: float = 7.0) -> Column:
    """The terms of ``docs`` (text) within a band of inverse document frequency, as an array of 64-bit masks.

    A term of the band is in one of every ``exp(idf_to)`` documents at least, so there
    are at most that many times the terms of an average document, for any number of
    documents.  A term is a bit by its hash; the few others that share a bit count as in
    the band too, the same in every text.  The array has a fixed size, 128 KB.
    """
    total = docs.count()
    bit = F.pmod(F.col("term"), F.lit(LEXICON_BITS))
    words = (docs.select(F.explode(terms_of(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n").between(total * math.exp(-idf_to), total * math.exp(-idf_from)))
             .groupBy(F.shiftright(bit, 6).alias("at"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(term, {LEXICON_BITS}) & 63 as int))")).alias("mask")))
    masks = docs.sparkSession.range(LEXICON_BITS // 64).join(words, F.col("id") == F.col("at"), "left")
    found = masks.agg(F.expr("array_join(transform(sort_array(collect_list(struct(id, coalesce(mask, 0L) AS mask))), "
                             "x -> string(x.mask)), ',')")).first()[0]
    return F.split(F.lit(found), ",").cast("array<bigint>")  # Spark folds this into a constant


def fingerprint(text: Column, masks: Column) -> Column:
    """One hash for each random subset of the lexicon.

    A subset is halved as long as the text still has terms in it, so that long and short
    texts alike are known by few terms in each.  A text without a term of the lexicon is
    known by all of its terms; one without any has the same hash everywhere.
    """
    def in_band(term: Column) -> Column:
        bit = F.pmod(term, F.lit(LEXICON_BITS))
        return F.getbit(F.element_at(masks, (F.shiftright(bit, 6) + 1).cast("int")), bit.bitwiseAND(63).cast("int")) == 1

    terms = terms_of(text)
    kept = F.filter(terms, in_band)
    # transform over an array of one value names that value, so that it is computed once.
    chosen = F.transform(F.array(F.struct(terms.alias("all"), kept.alias("kept"))), lambda t: F.array_sort(
        F.when(F.size(t["kept"]) > 0, t["kept"]).otherwise(t["all"])))

    def subset_hash(terms: Column, subset: Column) -> Column:
        def halvings(term: Column) -> Column:
            return F.floor(F.log2(F.shiftrightunsigned(F.xxhash64(term, subset), 1) + F.lit(1.0)))

        ranked = F.transform(terms, lambda t: F.struct(halvings(t).alias("left"), t.alias("term")))
        return F.transform(F.array(ranked), lambda r: F.transform(F.array(F.array_min(r)["left"]), lambda least: F.xxhash64(
            F.filter(r, lambda x: x["left"] == least))))[0][0]

    return F.transform(chosen, lambda terms: F.transform(
        F.sequence(F.lit(1), F.lit(N_SUBSETS)), lambda subset: subset_hash(terms, subset)))[0]


def as_text(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(F.shiftrightunsigned(h, 32)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of subsets on which two fingerprints agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(N_SUBSETS))


def with_next(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next``: the ``columns`` of the next row by descending ``key``; the first row follows the last.

    Rows are cut into ranges of the key of about equal size, each ordered in a task of its
    own.  The top row of each range is also sent to the range above, where it comes last.
    Rows with equal keys follow each other in the order of a hash.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = df.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)] or [0.5], 20 * parts).alias("tops"),
                 F.max(key).alias("top")).first()
    tops = sorted({*(row.tops or []), row.top} - {None}) or [0]
    # Two steps find the range: first among every so many tops, then among those in between.
    step = math.isqrt(len(tops)) + 1
    groups = [tops[i:i + step] for i in range(0, len(tops), step)]

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda top: top < F.col(key)))

    full = below(F.lit([g[-1] for g in groups]))
    fine = F.element_at(F.array(*[F.lit(g) for g in groups]), F.least(full + 1, F.lit(len(groups))))
    df = df.withColumn("part", F.coalesce(full * step + F.when(full < len(groups), below(fine)).otherwise(0), F.lit(0)))
    is_top = F.element_at(F.lit(tops), F.least(F.col("part") + 1, F.lit(len(tops)))) == F.col(key)
    here = F.struct(F.col("part"), F.lit(False).alias("guest"))
    above = F.struct(((F.col("part") + 1) % len(tops)).alias("part"), F.lit(True).alias("guest"))
    df = df.withColumn("place", F.explode(F.when(is_top, F.array(here, above)).otherwise(F.array(here))))
    df = df.withColumn("tie", F.xxhash64(*columns))
    order = f"OVER (PARTITION BY place.part ORDER BY place.guest, {key} DESC NULLS LAST, tie)"
    return (df.withColumn("next", F.expr(f"lead(struct({', '.join(columns)})) {order}"))
            .where("NOT place.guest").drop("part", "place", "tie"))


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each row of ``docs`` (doc_id, text) and an edited version of its text.

    The edit replaces the last third of the characters by as many from the start of the
    next document by descending doc_id.  Returns doc_id, n_chars, edited_sha256, both
    fingerprints, and the likeness of the document's to the edited one's and to the next
    document's.  A null text is empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    masks = lexicon(docs)
    rows = with_next(docs.withColumn("hashes", fingerprint(F.col("text"), masks)), "doc_id", ["text", "hashes"])
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    rows = rows.withColumn("n_chars", F.char_length("text").cast("long"))
    rows = rows.select("doc_id", "n_chars", "hashes", F.col("next.hashes").alias("next_hashes"), F.concat(
        F.substring("text", F.lit(1), (F.col("n_chars") - cut).cast("int")),
        F.substring("next.text", F.lit(1), cut)).alias("edited"))
    rows = rows.withColumn("edited_hashes", fingerprint(F.col("edited"), masks))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       as_text(F.col("hashes")).alias("fingerprint"), as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
                       likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
                       likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"))
