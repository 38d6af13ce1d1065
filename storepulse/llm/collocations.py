"""Phrases whose words occur together more often than their parts suggest, counted without loss.

Texts become blocks of word numbers.  Each block counts its runs of two and three words
in quotient filters: the numbers of a run are packed into one integer, an invertible
permutation spreads it evenly, its leading bits (the quotient) say where it stands and
only the rest (the full remainder) is stored, with a counter of mostly one byte.  A
filter covers one range of quotients.  The sorted filters of a range from all blocks are
merged, and the permutation is undone, so counts are exact however many runs there are.
"""

from __future__ import annotations

from array import array
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.hashtree import with_slot
from storepulse.session import new_run_dir

BLOCK_WORDS = 1_000_000     # words that a task numbers, and runs that it counts, at a time
RANGE_ENTRIES = 4_000_000   # runs that meet in one merge, about

_MARK = b"\xff"  # the end of a piece; no UTF-8 text holds this byte
_CUTS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", _MARK * 10 + b" ")


# --- words -> numbers ------------------------------------------------------------------

def split_words(text: str, slice_bytes: int = 1 << 20):
    """Lists of the words of ``text`` (A-Z lower-cased) in order, with a mark at the end of every piece.

    A long text comes in several lists, so it never stands in memory as single words.
    """
    data = (text.encode("utf-8").lower().translate(_CUTS) + _MARK).replace(_MARK, b" \xff ")
    start = 0
    while start < len(data):
        end = data.find(b" ", start + slice_bytes)
        end = end if end >= 0 else len(data)
        yield data[start:end].split()
        start = end


_BLOCKS = "block long, lang string, words array<binary>, counts array<long>, sequence binary"


def _number_words(batches):
    """Blocks of texts of one language: their distinct words with counts, and the texts as numbers of these."""
    first, made = TaskContext.get().partitionId() << 32, 0

    def start():
        numbers = defaultdict()
        numbers.default_factory = numbers.__len__
        return numbers[_MARK], numbers, array("i")

    def finish(lang, numbers, sequence):
        nonlocal made
        made += 1
        found = np.frombuffer(sequence, np.int32)
        return pa.RecordBatch.from_arrays([
            pa.array([first + made]), pa.array([lang], pa.string()), pa.array([list(numbers)[1:]], pa.list_(pa.binary())),
            pa.array([np.bincount(found, minlength=len(numbers))[1:]], pa.list_(pa.int64())),
            pa.array([found.tobytes()], pa.binary())], ["block", "lang", "words", "counts", "sequence"])

    blocks, size = defaultdict(start), 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            _, numbers, sequence = blocks[lang.as_py()]
            before = len(sequence)
            for words in split_words(text.as_py()):
                sequence.extend(map(numbers.__getitem__, words))
            size += len(sequence) - before
            if size >= BLOCK_WORDS:
                yield from (finish(key, *block[1:]) for key, block in blocks.items())
                blocks, size = defaultdict(start), 0
    yield from (finish(key, *block[1:]) for key, block in blocks.items())


# --- quotient filters --------------------------------------------------------------------

class Packing:
    """Three word numbers of ``bits`` bits each as one permuted integer, cut into range and place within it."""

    def __init__(self, bits: int, range_bits: int):
        self.bits, self.half = bits, (3 * bits + 1) // 2
        self.range_bits = min(self.half, max(range_bits, 2 * self.half - 63))  # the place fits in 63 bits
        self.place_bits = 2 * self.half - self.range_bits

    def _mixed(self, values: np.ndarray, turn: int) -> np.ndarray:
        h = (values + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (h ^ (h >> np.uint64(32))) & np.uint64((1 << self.half) - 1)

    def pack(self, one: np.ndarray, two: np.ndarray, three: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(range, place) of each run of words.  Each turn mixes one half into the other, which can be undone."""
        low_bits, bits = np.uint64(self.half - self.bits), np.uint64(self.bits)
        high = one | ((two >> low_bits) << bits)
        low = three | ((two & np.uint64((1 << int(low_bits)) - 1)) << bits)
        for turn in range(4):
            high, low = low, high ^ self._mixed(low, turn)
        kept = np.uint64(self.half - self.range_bits)
        return high >> kept, ((high & np.uint64((1 << int(kept)) - 1)) << np.uint64(self.half)) | low

    def unpack(self, number: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The word numbers of the runs at ``places`` of range ``number``."""
        half, kept = np.uint64(self.half), self.half - self.range_bits
        high, low = (places >> half) | np.uint64(number << kept), places & np.uint64((1 << self.half) - 1)
        for turn in reversed(range(4)):
            high, low = low ^ self._mixed(high, turn), high
        low_bits, bits, mask = np.uint64(self.half - self.bits), np.uint64(self.bits), np.uint64((1 << self.bits) - 1)
        return high & mask, ((high >> bits) << low_bits) | (low >> bits), low & mask


def _to_bytes(counts: np.ndarray) -> bytes:
    """Counts as one byte each; those of 255 and more follow whole behind."""
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype(np.int64).tobytes()


def _from_bytes(data: bytes, n: int) -> np.ndarray:
    counts = np.frombuffer(data, np.uint8, n).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data[n:], np.int64)
    return counts


def write_filter(places: np.ndarray, counts: np.ndarray, place_bits: int) -> tuple[int, bytes, bytes, bytes]:
    """(quotient bits, runs, remainders, counters) of sorted distinct ``places``.

    There are about as many quotients as places; ``runs`` says how many places each has.
    """
    quotient_bits = min(place_bits, max(0, len(places).bit_length() - 1))
    rest = place_bits - quotient_bits
    runs = np.bincount((places >> np.uint64(rest)).astype(np.int64), minlength=1 << quotient_bits)
    remainders = (places & np.uint64((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :(rest + 7) // 8]
    return quotient_bits, _to_bytes(runs), remainders.tobytes(), _to_bytes(counts)


def read_filter(quotient_bits: int, runs: bytes, remainders: bytes, counters: bytes,
                place_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted places of a filter and their counts."""
    per_quotient = _from_bytes(runs, 1 << quotient_bits)
    quotients = np.repeat(np.arange(1 << quotient_bits, dtype=np.uint64), per_quotient)
    rest = place_bits - quotient_bits
    places = np.zeros((len(quotients), 8), np.uint8)
    places[:, :(rest + 7) // 8] = np.frombuffer(remainders, np.uint8).reshape(len(quotients), -1)
    return places.view("<u8").ravel() | (quotients << np.uint64(rest)), _from_bytes(counters, len(quotients))


def _add_up(places: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct places in order, and the sums of their counts; sorted stretches are merged, not sorted anew."""
    order = np.argsort(places, kind="stable")
    places = places[order]
    begins = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
    return places[begins], np.add.reduceat(counts[order], begins)


_FILTERS = "range long, quotient_bits int, runs binary, remainders binary, counters binary"


def _count_runs(packing: Packing):
    """Filters of the runs of two and three words of each block (sequence, ids of its words)."""
    def filters(words: np.ndarray, begins: int):
        one, two, three = words[:begins], words[1:begins + 1], words[2:begins + 2]
        pair = (one > 0) & (two > 0)
        triple = pair & (three > 0)
        ranges, places = packing.pack(*(np.concatenate(parts) for parts in (
            (one[pair], one[triple]), (two[pair], two[triple]), (np.zeros(pair.sum(), np.uint64), three[triple]))))
        order = np.argsort(ranges, kind="stable")
        ranges, places = ranges[order], places[order]
        ends = np.append(np.flatnonzero(ranges[1:] != ranges[:-1]) + 1, len(ranges)) if len(ranges) else []
        start = 0
        for end in ends:
            distinct, counts = np.unique(places[start:end], return_counts=True)
            yield int(ranges[start]), *write_filter(distinct, counts, packing.place_bits)
            start = end

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                sequence = np.frombuffer(batch.column(0)[i].as_py(), np.int32)
                known = batch.column(1)[i].values
                ids = np.zeros(int(sequence.max()) + 1, np.uint64)
                ids[known.field(0).to_numpy() + 1] = known.field(1).to_numpy()
                for start in range(0, len(sequence), BLOCK_WORDS):
                    words = np.append(ids[sequence[start:start + BLOCK_WORDS + 2]], np.zeros(2, np.uint64))
                    rows = list(filters(words, min(BLOCK_WORDS, len(sequence) - start)))
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                            zip(*rows), (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                            ["range", "quotient_bits", "runs", "remainders", "counters"])
    return run


def _merge(packing: Packing, min_count: int):
    """Merge the filters of one range; only runs that occur often enough are unpacked."""
    def run(filters: pd.DataFrame) -> pd.DataFrame:
        read = [read_filter(*row, packing.place_bits) for row in
                zip(filters["quotient_bits"], filters["runs"], filters["remainders"], filters["counters"])]
        places, counts = _add_up(*(np.concatenate(parts) for parts in zip(*read)))
        often = counts >= min_count
        words = packing.unpack(int(filters["range"].iloc[0]), places[often])
        return pd.DataFrame(dict(zip(("one", "two", "three"), (w.astype(np.int64) for w in words))) | {"a": counts[often]})
    return run


# --- scores ----------------------------------------------------------------------------------

def _score(left: str, right: str) -> str:
    """Whole part of 1000000 * a * a / (left * right), in whole numbers of up to 38 digits."""
    return (f"(1000000BD * CAST(a AS decimal(15,0)) * CAST(a AS decimal(15,0))) "
            f"div (CAST({left} AS decimal(18,0)) * CAST({right} AS decimal(18,0)))")


def find_collocations(docs: DataFrame, min_count: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two and three words of each language of ``docs`` (lang, text).

    Returns lang, rank, phrase, a (occurrences of the phrase), l and r (of its two parts),
    n (of all words of the language) and score, 1000000 * a * a / (l * r) rounded down for
    the cut into parts that gives least.  Phrases never reach over ``.,;:!?`` or a line end.
    Those that occur fewer than ``min_count`` times are left out, and so are those that lie
    in a longer such phrase which has at least ``inside_percent`` hundredths of their
    occurrences.  Ties go to the more frequent, then to the first phrase in byte order.

    A null text is empty, a null lang counts as ``und``; repeated rows count each time.
    Without a phrase that is frequent enough there are no rows.  Words that are rarer than
    ``min_count`` cannot be part of a phrase, so only the others get numbers.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "collocations")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").where("text <> ''")
    blocks = stored(texts.mapInArrow(_number_words, _BLOCKS), "blocks")
    found = (blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w"))
             .select("block", "lang", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("n")))
    counted = stored(found.groupBy("lang", "word").agg(F.sum("n").alias("n")), "counted")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = counted.where(F.col("n") >= min_count).withColumn("every", F.lit(0))
    names = stored(with_slot(frequent, "every", ["lang", "word"], 1)
                   .select("lang", "word", "n", (F.col("slot") + 1).alias("id")), "names")

    n_words = counted.agg(F.sum("n")).first()[0] or 0
    packing = Packing(max(1, names.count().bit_length()), (2 * n_words // RANGE_ENTRIES).bit_length())
    ids = (found.join(names.select("lang", "word", "id"), ["lang", "word"])
           .groupBy("block").agg(F.collect_list(F.struct("place", "id")).alias("ids")))
    filters = (blocks.select("block", "sequence").join(ids, "block").select("sequence", "ids")
               .mapInArrow(_count_runs(packing), _FILTERS))
    phrases = stored(filters.groupBy("range").applyInPandas(_merge(packing, min_count), "one long, two long, three long, a long"),
                     "phrases")

    pairs, triples = phrases.where("three = 0").drop("three"), phrases.where("three > 0")
    words = {w: names.select(F.col("id").alias(w), F.col("word").alias(f"word_{w}"), F.col("n").alias(f"n_{w}"))
             for w in ("one", "two", "three")}
    longer = (triples.select("one", "two", "a").union(triples.select("two", "three", "a"))
              .groupBy("one", "two").agg(F.max("a").alias("longer")))
    kept_pairs = (pairs.join(longer, ["one", "two"], "left")
                  .where(f"longer IS NULL OR 100L * longer < {inside_percent}L * a")
                  .join(words["one"], "one").join(words["two"], "two")
                  .selectExpr("one", "array(word_one, word_two) AS words", "a", "n_one AS l", "n_two AS r",
                              f"{_score('n_one', 'n_two')} AS score"))
    cut_triples = (triples.join(pairs.select("one", "two", F.col("a").alias("n_head")), ["one", "two"])
                   .join(pairs.selectExpr("one AS two", "two AS three", "a AS n_tail"), ["two", "three"])
                   .join(words["one"], "one").join(words["two"], "two").join(words["three"], "three")
                   .selectExpr("one", "array(word_one, word_two, word_three) AS words", "a", "n_one", "n_tail", "n_head", "n_three",
                               f"{_score('n_one', 'n_tail')} AS early", f"{_score('n_head', 'n_three')} AS late")
                   .selectExpr("one", "words", "a", "if(early <= late, n_one, n_head) AS l",
                               "if(early <= late, n_tail, n_three) AS r", "least(early, late) AS score"))
    # The best of each part of a language first, so that no task sorts a whole language.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rank = "CAST(row_number() OVER (PARTITION BY lang{} ORDER BY score DESC, a DESC, phrase) AS bigint)"
    return (kept_pairs.union(cut_triples).join(names.select(F.col("id").alias("one"), "lang"), "one")
            .withColumn("phrase", F.expr("array_join(transform(words, w -> CAST(w AS string)), ' ')"))
            .withColumn("part", F.expr(f"pmod(xxhash64(phrase), {parts})"))
            .withColumn("rank", F.expr(rank.format(", part"))).where(F.col("rank") <= top)
            .withColumn("rank", F.expr(rank.format(""))).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
