"""Near-duplicate documents by SimHash fingerprints.

Equal fingerprints are collapsed first. Two fingerprints that differ in at
most r of 64 bits agree on at least two of r + 2 blocks of bits, so only those
that share two blocks are compared; buckets of such fingerprints are cut into
cells of bounded size, and every pair of a large bucket meets in one cell.

Within a cell the comparison is bit-sliced: fingerprints are stored as
vertical bit planes, and one bitwise operation handles 64 pairs. Distances are
kept in carry-save counters that overflow just beyond r; rows whose
distances have all overflowed are abandoned, and so is a cell without others.
Cells report trees of links, never all pairs.
"""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import read_texts, stored
from touchline.llm.components import components

CELL_ROWS = 512            # fingerprints of one bucket that meet at a time
SHINGLES_AT_ONCE = 1 << 20


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a text's word shingles: a bit is set if it is set in more
    than half of the shingles' XXH64 hashes. A text without words has 0."""
    found = text.lower().split()      # ASCII case and white space only
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(islice(found, i, None) for i in range(words)))) \
        if len(found) >= words else iter([b" ".join(found)])
    votes, total = np.zeros(64, np.int64), 0
    while hashes := [xxhash.xxh64_intdigest(s, 42) for s in islice(shingles, SHINGLES_AT_ONCE)]:
        bits = np.unpackbits(np.array(hashes, ">u8").view("u1").reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big", signed=True)


def near_pairs(prints: np.ndarray, radius: int) -> np.ndarray:
    """Which of the uint64 fingerprints differ in at most ``radius`` bits, as
    a square boolean matrix without its diagonal."""
    n, words = len(prints), (len(prints) + 63) // 64
    bits = np.unpackbits(prints.astype(">u8").view("u1").reshape(-1, 8), axis=1).T
    planes = np.zeros((64, words * 8), "u1")
    planes[:, :(n + 7) // 8] = np.packbits(bits, axis=1, bitorder="little")
    planes = planes.view("<u8")
    asked = np.where(bits, ~np.uint64(0), np.uint64(0))

    far = np.zeros((n, words * 64), "u1")
    far[:, n:] = 1
    far[np.arange(n), np.arange(n)] = 1
    far = np.packbits(far, axis=1, bitorder="little").view("<u8")
    # Counters start so high that a distance of radius + 1 overflows them.
    width = radius.bit_length()
    spare = (1 << width) - 1 - radius
    counters = [np.full((n, words), ~np.uint64(0) if spare >> j & 1 else np.uint64(0)) for j in range(width)]
    rows = np.arange(n)
    near = np.zeros((n, n), bool)
    for b in range(64):
        carry = planes[b] ^ asked[b, rows, None]
        for counter in counters:
            over = counter & carry
            counter ^= carry
            carry = over
        far |= carry
        if b % 8 == 7:
            alive = (~far).any(axis=1)
            if not alive.any():
                return near
            if 2 * alive.sum() < len(rows):
                rows, far, counters = rows[alive], far[alive], [c[alive] for c in counters]
    near[rows] = np.unpackbits((~far).view("u1"), axis=1, bitorder="little")[:, :n]
    return near


def _linked(nodes: np.ndarray, prints: np.ndarray, radius: int):
    """(node, smallest node it is linked to within these rows), others left out."""
    order = np.argsort(nodes, kind="stable")
    nodes, near = nodes[order], near_pairs(prints[order], radius)
    some = np.flatnonzero(near.any(axis=1))
    near, label = near[np.ix_(some, some)], np.arange(len(some))
    while len(some):
        lower = np.minimum(label, np.where(near, label, len(some)).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    moved = label != np.arange(len(some))
    return nodes[some[moved]], nodes[some[label[moved]]]


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``u``, ``v`` that connect the same rows of ``prints`` (distinct
    ``print``, with its ``node``) as all pairs within ``radius`` bits do."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in pair) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("node", "print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("band"), F.col("print").bitwiseAND(F.lit(m).cast("bigint")).alias("key"))
        for i, m in enumerate(signed)])).alias("k")).select("node", "print", "k.*")
    sizes = keyed.groupBy("band", "key").count().filter("count > 1")
    parts = F.ceil(F.col("count") / CELL_ROWS)
    part = F.pmod(F.xxhash64("print"), parts)
    celled = keyed.join(sizes, ["band", "key"]).select(
        "node", "print", "band", "key", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    ).select("node", "print", F.xxhash64("band", "key", F.least("part", "other"), F.greatest("part", "other")).alias("cell"))

    def compare(batches):
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            cell = rows["cell"].to_numpy()
            starts = np.flatnonzero(np.diff(cell)) + 1      # a cell may go on in the next batch
            if not len(starts):
                held = rows
                continue
            held = rows.slice(int(starts[-1]))
            yield from found(rows.slice(0, int(starts[-1])))
        if held is not None:
            yield from found(held)

    def found(rows):
        """Whole cells, small ones compared together."""
        cell = rows["cell"].to_numpy()
        nodes, values = rows["node"].to_numpy(), rows["print"].to_numpy().astype(np.uint64)
        stops = np.append(np.flatnonzero(np.diff(cell)) + 1, len(cell))
        first = 0
        while first < len(cell):
            fits = stops[np.searchsorted(stops, first + CELL_ROWS, "right") - 1]
            last = int(fits) if fits > first else int(stops[np.searchsorted(stops, first, "right")])
            u, v = _linked(nodes[first:last], values[first:last], radius)
            if len(u):
                yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])
            first = last

    return celled.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "u bigint, v bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint (bigint)
    and component_id, the smallest doc_id that links of at most ``radius``
    differing bits reach.

    Null and empty texts have fingerprint 0, which is linked like any other.
    Repeated rows come out repeated; rows without doc_id are in no group.
    """
    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        raw = pc.fill_null(texts, "").cast(pa.binary())
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in raw], pa.int64())

    marked = stored(docs.select("doc_id", prints("text").alias("print")))
    nodes = stored(marked.filter("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node")))
    roots = components(links(nodes, radius))
    grouped = nodes.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component_id"))
    found = marked.join(grouped, "print", "left")
    return found.select("doc_id", F.col("print").alias("fingerprint"),
                        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = near_duplicates(read_texts(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
