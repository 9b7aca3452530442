"""Near-duplicate documents by 64-bit SimHash fingerprints.

A document's fingerprint is the bitwise majority of the hashes of its word shingles, so
documents that share most shingles get fingerprints that differ in few bits. Two
fingerprints link when at most ``MAX_BITS`` bits differ, and a group is everything that
links connect.

Exact copies collapse to one fingerprint first. Fingerprints are then dealt into cells
that two linked ones always share: with the 64 bits cut into five blocks, three differing
bits leave at least two blocks untouched, so one cell for each pair of blocks suffices and
no link is lost. Inside a cell every fingerprint has a row in a table of Hamming distances
to reference fingerprints ("pivots"). By the triangle inequality two rows that differ by
more than ``MAX_BITS`` in any column cannot link, which discards most pairs; the rest are
verified bit by bit. Only links that join two parts of a cell are kept (a spanning
forest), so a cell of thousands of near copies yields as many rows as it holds, not their
pairs. A cell too large for one task is cut into parts that meet two by two.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmetrics.llm.common import keep_decided, saved, text_sha
from logmetrics.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Widths of the five blocks of bits, and how many fingerprints one part of a cell holds.
BLOCKS = (13, 13, 13, 13, 12)
CELL_ROWS = 4000
#: Reference fingerprints: hashes of 0 to 15, as good as random.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i)) for i in range(16)], np.uint64)
HASHES_AT_ONCE = 1 << 16


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as a signed 64-bit integer; 0 without words.

    Words are split at ASCII white space after lower-casing A-Z. Repeated shingles count
    each time; a text shorter than one shingle is a single shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at : at + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, sha, fp`` for every row of ``docs``: the digest of its text and its
    fingerprint (null texts count as empty)."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", text_sha().alias("sha"), simhash("text").alias("fp"))


def _masks() -> list[int]:
    """For each pair of blocks, the signed 64-bit mask that keeps their bits."""
    blocks, at = [], 0
    for width in BLOCKS:
        blocks.append(((1 << width) - 1) << at)
        at += width
    both = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in both]


def link_rows(cells: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of a spanning forest of the links within each cell; rows of a cell
    stand together. Each step compares all rows with the row ``step`` places further."""
    table = np.bitwise_count(fps[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    root = np.arange(len(fps))
    found: list[tuple[int, int]] = []
    left, step = root.copy(), 0
    while True:
        step += 1
        left = left[left < len(fps) - step]
        left = left[cells[left] == cells[left + step]]
        if not len(left):
            break
        i = left[root[left] != root[left + step]]
        for pivot in range(table.shape[1]):
            if len(i):
                i = i[np.abs(table[i, pivot] - table[i + step, pivot]) <= max_bits]
        i = i[np.bitwise_count(fps[i] ^ fps[i + step]) <= max_bits]
        for a in i.tolist():
            x, y = a, a + step
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                found.append((a, a + step))
        if len(i):
            while (up := root[root] != root).any():
                root[up] = root[root[up]]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``src, dst`` between different fingerprints (``fp``, one row each) that
    connect exactly what all pairs within ``max_bits`` bits connect."""
    if max_bits > 3:
        raise ValueError("cells of two untouched blocks out of five cover at most 3 differing bits")
    keys = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(_masks())])
    dealt = distinct.select("fp", F.explode(keys).alias("key"))
    shared = dealt.groupBy("key").count().where("count > 1")
    shared = saved(shared.select("key", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts")), "simhash-cells")
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    meets = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: (other != F.col("own")) | (F.col("parts") == 1))
    cells = (
        dealt.join(shared, "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(meets))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "fp")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"cell": np.array([], np.int64), "fp": np.array([], np.int64)})

        def linked(rows: pd.DataFrame) -> pd.DataFrame:
            fps = rows["fp"].to_numpy(np.int64)
            a, b = link_rows(rows["cell"].to_numpy(), fps.view(np.uint64), max_bits)
            return pd.DataFrame({"src": fps[a], "dst": fps[b]})

        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True)
            whole = rows["cell"] != rows["cell"].iloc[-1] if len(rows) else slice(None)
            rest = rows[~whole] if len(rows) else rows
            yield linked(rows[whole])
        yield linked(rest)

    return cells.repartition("cell").sortWithinPartitions("cell", "fp").mapInPandas(link, "src long, dst long").distinct()


def fingerprint_groups(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fp, label, component_id`` for each fingerprint of ``rows`` (``doc_id, fp``): its
    group's name, the same for all fingerprints that links connect, and smallest doc_id."""
    distinct = saved(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    links = saved(fingerprint_links(distinct.select("fp"), max_bits), "simhash-links")
    linked = connected_components(links).select(F.col("path").alias("fp"), F.col("component").alias("label"))
    labelled = distinct.join(linked, "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    labelled = saved(labelled, "simhash-labels")
    smallest = saved(labelled.groupBy("label").agg(F.min("first_id").alias("component_id")), "simhash-smallest")
    return saved(labelled.join(smallest, "label").select("fp", "label", "component_id"), "simhash-groups")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``fp`` (signed fingerprint) and
    ``component_id``, the smallest doc_id that links reach from it, itself included.

    Null and empty texts have fingerprint 0 and link like any other. Rows with equal text
    share a group whatever their ids; null ids count as no id, so a group of them alone
    has a null component. Other columns of ``docs`` are ignored, and an empty table gives
    an empty result."""
    rows = saved(fingerprints(docs, shingle_words).select("doc_id", "fp"), "simhash-rows")
    return rows.join(fingerprint_groups(rows, max_bits), "fp").select("doc_id", "fp", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates, all columns unchanged: of each group
    exactly one row stays, that with the smallest doc_id (null ids rank last, and texts that
    share an id by their digest)."""
    rows = saved(fingerprints(docs, shingle_words), "simhash-rows")
    keys = rows.groupBy("fp", "doc_id", "sha").agg(F.count(F.lit(1)).alias("rows"))
    keys = saved(keys.join(fingerprint_groups(rows, max_bits), "fp").select("label", "doc_id", "sha", "rows"), "simhash-keys")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "sha")
    groups = keys.groupBy(F.col("label").alias("of")).agg(F.min(key).alias("first"), F.sum("rows").alias("all")).where("all > 1")
    decided = keys.join(saved(groups, "simhash-first"), F.col("label") == F.col("of")).withColumn("stays", key == F.col("first"))
    decided = decided.where("not stays or rows > 1").select("doc_id", "sha", "stays")
    return keep_decided(docs, text_sha(), saved(decided, "simhash-decided"))


def hex_fingerprint(column: str = "fp"):
    """A signed fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))
