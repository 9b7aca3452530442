"""Phrases whose words stand together far more often than chance, for each language.

Counting every phrase of a corpus is mostly counting phrases that are seen once. So words
are counted first, then pairs of frequent words, then phrases of three words made of
frequent pairs, and then by name the frequent ones of all these and what they make up. Each count goes over all texts. A task works on blocks of words. Inside a
block, words are numbered by rank of frequency, and the pairs of neighbouring ranks fall
into square tiles: crowded tiles, those of the most frequent words, are counted by direct
address in a dense array, all others together as a sorted list of coordinates. Pairs are
then ranked themselves, and two that overlap in a word make a phrase of three words, and
so on. Each task adds up its blocks, and Spark the tasks.

Most of the shorter phrases are rare, so they are first counted by a short hash. A task adds up
its blocks and sends the hashes in sorted lists, which take a third of the room of the words.

What was frequent in an earlier count reaches the tasks as a bit table of fixed size. It
may let a rare phrase pass, which the next sum removes, and never leaves out a frequent one.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmetrics.llm.common import saved

LEAST, LONGEST, TOP, COVERED = 100, 5, 2000, 100
#: Words that a task holds, and bytes of one text that are split at a time.
BLOCK_WORDS, TEXT_BYTES = 2_000_000, 1 << 23
#: Ranks on each side of a tile, how many tiles a side may be dense, and how crowded they are.
TILE, DENSE_TILES, CROWDED = 1024, 4, 1 / 32
#: Lists that hashes are dealt to, and how many a task adds up before it sends them.
HASH_LISTS, HASHES_HELD = 1 << 14, 4_000_000
#: Phrases that a task adds up by name before it sends them, and partitions it may read for that.
PHRASES_HELD, PARTITIONS_JOINED = 1_000_000, 8
#: Bits of the table of frequent phrases (16 MB), and how many Spark's bitmaps hold.
FILTER_BITS, BITMAP_BITS = 1 << 27, 1 << 15
#: Words of the longest phrases that are counted by hash before they are counted by name.
HASHED = 3

#: A block: its distinct words, ``BREAK`` first, their counts, and the number of the word at each place.
Numbered = tuple[list[bytes], np.ndarray, np.ndarray]

BREAK = b"\xff"  # stands between pieces; no UTF-8 text holds this byte
_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + 10 * BREAK)


def split_words(text: str) -> Iterator[list[bytes]]:
    """The words of a text in lower case (A-Z only), with ``BREAK`` between its pieces. A long
    text comes in parts that end where a piece ends."""
    raw, at = text.encode().translate(_BYTES), 0
    while at < len(raw):
        end = raw.find(BREAK, at + TEXT_BYTES)
        end = len(raw) if end < 0 else end
        yield [*raw[at:end].replace(BREAK, b" \xff ").split(), BREAK]
        at = end + 1


def count_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair of ranks (first, second) with its count, and for each place the
    number of the pair that stands there."""
    pair_at = np.empty(len(a), np.int64)
    tile = np.where((a < TILE * DENSE_TILES) & (b < TILE * DENSE_TILES), a // TILE * DENSE_TILES + b // TILE, -1)
    held = np.bincount(tile + 1, minlength=DENSE_TILES**2 + 1)[1:]
    firsts, seconds, counts, found = [], [], [], 0
    rest = np.ones(len(a), bool)
    for t in np.flatnonzero(held > CROWDED * TILE**2).tolist():
        at = np.flatnonzero(tile == t)
        rest[at] = False
        cell = a[at] % TILE * TILE + b[at] % TILE
        dense = np.bincount(cell, minlength=TILE**2)
        used = np.flatnonzero(dense)
        pair_at[at] = found + (np.cumsum(dense > 0) - 1)[cell]
        firsts.append(t // DENSE_TILES * TILE + used // TILE)
        seconds.append(t % DENSE_TILES * TILE + used % TILE)
        counts.append(dense[used])
        found += len(used)
    pairs, place, n = np.unique(a[rest] << 32 | b[rest], return_inverse=True, return_counts=True)
    pair_at[rest] = found + place
    return np.concatenate([*firsts, pairs >> 32]), np.concatenate([*seconds, pairs & 0xFFFFFFFF]), np.concatenate([*counts, n]), pair_at


def _hashes(words: list[bytes], lang: bytes) -> np.ndarray:
    """A number below ``HASH_LISTS << 32`` for each word of a language."""
    whole = np.fromiter((xxhash.xxh64_intdigest(lang + w) for w in words), np.uint64, len(words))
    return whole % np.uint64(HASH_LISTS << 32)


def _pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number below ``HASH_LISTS << 32`` for each phrase, from the hashes of its two ends."""
    mixed = (first ^ first >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> np.uint64(32)) % np.uint64(HASH_LISTS << 32)


def _passes(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether the phrase of each hash may be frequent, by the bit table."""
    at = hashes % np.uint64(FILTER_BITS)
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _ranks(counts: np.ndarray, use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The used entries from the most frequent on, and the rank of every entry (-1: unused)."""
    order = np.flatnonzero(use)
    order = order[np.argsort(-counts[order], kind="stable")]
    rank = np.full(len(counts), -1, np.int64)
    rank[order] = np.arange(len(order))
    return order, rank


def ranked_phrases(numbered: Numbered, lang: bytes, longest: int, filters: list[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length up to ``longest``, the hashes and counts of a block's phrases by rank,
    and the ranks of their two ends, which are one word shorter (of a word: its number).
    ``filters`` has the bit tables of frequent phrases, from single words on; others stay out."""
    words, counts, codes = numbered
    hashes, first, at = _hashes(words, lang), np.arange(len(words)), np.arange(len(codes))
    second = first
    for length in range(1, longest + 1):
        if length > 1:
            at = np.flatnonzero((places[:-1] >= 0) & (places[1:] >= 0))
            first, second, counts, codes = count_pairs(places[at], places[at + 1])
            hashes = _pair_hashes(hashes[first], hashes[second])
        use = _passes(hashes, filters[length - 1]) if length <= len(filters) else np.ones(len(counts), bool)
        if length == 1:
            use[0] = False
        order, rank = _ranks(counts, use)
        places = np.full(len(numbered[2]), -1, np.int64)
        places[at] = rank[codes]
        hashes, counts = hashes[order], counts[order]
        yield hashes, counts, first[order], second[order]


def block_hashes(numbered: Numbered, lang: bytes, filters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a block's phrases one word longer than those of the last bit table,
    made of frequent ones, with their counts."""
    *_, (hashes, counts, _, _) = ranked_phrases(numbered, lang, len(filters) + 1, filters)
    return hashes, counts


def block_phrases(numbered: Numbered, lang: bytes, longest: int, filters: list[np.ndarray]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The phrases of a block, from single words on, with their counts. First comes the empty
    phrase with the count of all words."""
    yield [b""], np.array([len(numbered[2]) - numbered[1][0]])
    steps = ranked_phrases(numbered, lang, longest, filters)
    _, counts, first, _ = next(steps)
    phrases = [numbered[0][i] for i in first.tolist()]
    ends = [b" " + p for p in phrases]
    yield phrases, counts
    for _, counts, first, second in steps:
        first, second = first.tolist(), second.tolist()
        phrases, ends = [phrases[i] + ends[j] for i, j in zip(first, second, strict=True)], [ends[j] for j in second]
        yield phrases, counts


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Numbered]]:
    """A task's texts as blocks of words of one language. Words are numbered as they come,
    since a number takes a tenth of a word's room."""
    held: dict[str, tuple[defaultdict[bytes, int], array]] = {}
    total = 0

    def block(lang: str) -> tuple[str, Numbered]:
        codes, places = held.pop(lang)
        at = np.frombuffer(places, np.int32)
        return lang, (list(codes), np.bincount(at, minlength=len(codes)), at)

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            for words in split_words(text.as_py()):
                if lang not in held:
                    held[lang] = defaultdict(count(1).__next__, {BREAK: 0}), array("i")
                codes, places = held[lang]
                places.extend(map(codes.__getitem__, words))
                total += len(words)
                if total >= BLOCK_WORDS:
                    most = max(held, key=lambda k: len(held[k][1]))
                    total -= len(held[most][1])
                    yield block(most)
    while held:
        yield block(next(iter(held)))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))


def task_phrases(batches: Iterator[pa.RecordBatch], longest: int, filters: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """``lang, phrase, n`` of a task's texts. Its blocks are added up first, since they mostly
    hold the same frequent phrases; what exceeds ``PHRASES_HELD`` is sent on the way."""
    held = pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
    for lang, numbered in _blocks(batches):
        parts = [held]
        for phrases, counts in block_phrases(numbered, lang.encode() + b" ", longest, filters):
            names = pa.array(phrases, pa.binary()).cast(pa.string())
            parts.append(pa.table({"lang": pa.array([lang] * len(names), pa.string()), "phrase": names, "n": pa.array(counts, pa.int64())}))
        sums = pa.concat_tables(parts).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
        held = sums.rename_columns(["lang", "phrase", "n"])
        if len(held) >= PHRASES_HELD:
            yield from held.to_batches(100_000)
            held = held.slice(0, 0)
    yield from held.to_batches(100_000)


def phrase_parts(docs: DataFrame, longest: int, filters: list[np.ndarray]) -> DataFrame:
    """``lang, phrase, n`` of each task's phrases. Nearly every task meets nearly every frequent
    phrase, so there are only as many tasks as can run at once, unless one would then read more
    than ``PARTITIONS_JOINED`` partitions."""
    texts = _texts(docs)
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-texts.rdd.getNumPartitions() // PARTITIONS_JOINED))
    return texts.coalesce(tasks).mapInArrow(lambda batches: task_phrases(batches, longest, filters), "lang string, phrase string, n long")


def count_phrases(docs: DataFrame, longest: int, filters: list[np.ndarray], least: int) -> DataFrame:
    """``lang, phrase, n`` of the phrases of up to ``longest`` words seen at least ``least``
    times, and of the empty phrase, counted once for each word of its language."""
    parts = phrase_parts(docs, longest, filters)
    return parts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, each with the sum of its counts."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def frequent_hashes(docs: DataFrame, filters: list[np.ndarray], least: int) -> np.ndarray:
    """The next bit table after ``filters``: of the phrases one word longer that are seen at
    least ``least`` times. Phrases that share a hash are counted together, so a rare one may
    be in the table."""

    def hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = np.empty(0, np.uint64), np.empty(0, np.int64)

        def lists() -> Iterator[pa.RecordBatch]:
            of = (hashes >> np.uint64(32)).astype(np.int32)
            starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]][: len(of)])
            ends = pa.array(np.r_[starts, len(of)], pa.int32())
            column = lambda values: pa.ListArray.from_arrays(ends, pa.array(values, pa.int32()))
            rests = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
            rows = pa.record_batch({"list": pa.array(of[starts]), "hashes": column(rests), "counts": column(np.minimum(counts, least))})
            for at in range(0, len(rows), 1024):
                yield rows.slice(at, 1024)

        for lang, numbered in _blocks(batches):
            more = block_hashes(numbered, lang.encode() + b" ", filters)
            hashes, counts = add_up(np.concatenate([hashes, more[0]]), np.concatenate([counts, more[1]]))
            if len(hashes) >= HASHES_HELD:
                yield from lists()
                hashes, counts = hashes[:0], counts[:0]
        yield from lists()

    parts = _texts(docs).mapInArrow(hash_lists, "list int, hashes array<int>, counts array<int>").repartition("list")
    each = parts.select("list", F.inline(F.arrays_zip("hashes", "counts")).alias("hash", "n"))
    often = each.groupBy("list", "hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.pmod(F.col("hash").cast("long"), F.lit(FILTER_BITS)) + 1
    maps = often.select(F.bitmap_bucket_number(bit).alias("map"), F.bitmap_bit_position(bit).alias("bit"))
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in maps.groupBy("map").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        at = (row["map"] - 1) * BITMAP_BITS // 8
        table[at : at + BITMAP_BITS // 8] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return table


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP, covered: int = COVERED) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words for each language: ``lang, rank, phrase,
    a, l, r, n, score``.

    Texts are split at ``.,;:!?`` and line ends, and no phrase reaches across. ``a`` counts
    the phrase, ``n`` all words. Where a phrase is cut in two, its parts are seen ``l`` and
    ``r`` times, and floor(1000 a n / (l r)) tells how much more often than by chance they
    meet; the weakest cut is the phrase's score. A phrase seen less than ``least`` times is
    no candidate, and one is dropped if a longer candidate holds it in at least ``covered``
    percent of its places.

    Null texts are empty and a null language is 'und'. Repeated rows count each time, other
    columns are ignored, and tables without words give no rows."""
    filters: list[np.ndarray] = []
    for _ in range(min(longest, HASHED)):
        filters.append(frequent_hashes(docs, filters, least))
    known = saved(count_phrases(docs, longest, filters, least), "phrases")
    totals = known.where("phrase = ''").select("lang", F.col("n").alias("all"))
    known = known.where("phrase != ''")
    long = known.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)

    inner = F.explode(F.array(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1)))
    inside = long.where(F.size("words") > 2).select("lang", inner.alias("part"), "n")
    inside = inside.groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("n").alias("longer"))
    apart = F.coalesce(100 * F.col("longer") < covered * F.col("n"), F.lit(True))
    kept = long.join(inside, ["lang", "phrase"], "left").where(apart).select("lang", "phrase", "words", F.col("n").alias("a"))

    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words")).alias("rest"))
    seen = lambda part, count: known.select("lang", F.col("phrase").alias(part), F.col("n").alias(count))
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact("a") * exact("n"), exact("l") * exact("r"))
    scored = cuts.join(seen("first", "l"), ["lang", "first"]).join(seen("rest", "r"), ["lang", "rest"]).join(totals.withColumnRenamed("all", "n"), "lang")
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
