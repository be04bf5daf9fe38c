"""Removal of lines that repeat across documents.

Documents are dealt into batches of a few megabytes. A batch reports each of
its distinct lines once, as a 128-bit hash with the smallest document that has
it, so a line found in a third of all documents weighs no more than one row
per batch. The reports go to shards of the hash space. A shard builds a
minimal perfect hash over its distinct lines, which numbers n lines from 0 to
n - 1 in about three bits each; compact arrays at those numbers hold
fingerprints, document counts and first documents. The batches' lines probe
these arrays, and each batch learns which of its lines repeat and who keeps
them. Texts are never joined line by line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import read_texts, spare_name

BATCH_BYTES = 4 << 20      # text per batch of documents
SHARD_BYTES = 64 << 20     # text per shard of the line hashes
NO_ID = np.iinfo(np.int64).max


class PerfectHash:
    """Minimal perfect hash of distinct 128-bit keys, as rows of two uint64.

    Level by level, keys that are alone at their position in a bit array
    twice their number are settled; the others go on to the next level. A
    key's number is the rank of its bit. Unknown keys get any number or -1.
    """

    def __init__(self, keys: np.ndarray):
        self.levels = []
        settled = 0
        while len(keys):
            words = len(keys) // 32 + 1
            at = self._position(keys, len(self.levels), words)
            alone = np.bincount(at, minlength=words * 64) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            ranks = settled + np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
            self.levels.append((bits, ranks))
            settled = int(ranks[-1])
            keys = keys[~alone[at]]

    @staticmethod
    def _position(keys, level, words):
        mixed = keys[:, 0] ^ (keys[:, 1] + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(words * 64)).astype(np.int64)

    def number(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        rest = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(self.levels):
            at = self._position(keys[rest], level, len(bits))
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[rest[hit]] = (ranks[at >> 6] + below)[hit]
            rest = rest[~hit]
        return found


def _key(line: bytes, shortest: int) -> bytes | None:
    """The hash of a line without outer white space and ASCII case; none if
    it has fewer than ``shortest`` code points."""
    line = line.strip()
    if len(line) < shortest or len(line) < 4 * shortest and len(line.decode()) < shortest:
        return None
    return xxhash.xxh3_128_digest(line.lower())


def _lines(text: bytes | None) -> list[bytes]:
    return (text or b"").split(b"\n")


def _report(rows: pa.Table, shards: int, shortest: int) -> pa.Table:
    """What a batch of documents tells each shard about its distinct lines."""
    owner: dict[bytes, int] = {}
    count: dict[bytes, int] = {}
    names = rows["doc"].fill_null(NO_ID).to_pylist()
    last = None
    seen: set[bytes] = set()
    for i in np.argsort(np.array(names), kind="stable").tolist():
        if names[i] != last:       # rows that repeat an id are one document
            last, seen = names[i], set()
        for line in _lines(rows["body"][i].as_py()):
            key = _key(line, shortest)
            if key is not None and key not in seen:
                seen.add(key)
                owner.setdefault(key, last)
                count[key] = count.get(key, 0) + 1
    keys = np.frombuffer(b"".join(owner), "<u8").reshape(-1, 2)
    owners = np.fromiter(owner.values(), np.int64, len(owner))
    counts = np.minimum(np.fromiter(count.values(), np.int64, len(owner)), 2).astype("u1")
    shard = (keys[:, 0] % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []
    batch = rows["batch"][0].as_py()
    return pa.table({
        "shard": pa.array([int(shard[p[0]]) for p in parts], pa.int64()),
        "batch": pa.array([batch] * len(parts), pa.int64()),
        "lines": pa.array([keys[p].tobytes() for p in parts], pa.binary()),
        "owners": pa.array([owners[p].tobytes() for p in parts], pa.binary()),
        "counts": pa.array([counts[p].tobytes() for p in parts], pa.binary()),
    })


def _answer(rows: pa.Table) -> pa.Table:
    """A shard's answers: each batch's lines that are in two documents or
    more, with the smallest document that has them."""
    joined = {n: b"".join(rows[n].to_pylist()) for n in ("lines", "owners", "counts")}
    keys = np.frombuffer(joined["lines"], "<u8").reshape(-1, 2)
    owners, counts = np.frombuffer(joined["owners"], "<i8"), np.frombuffer(joined["counts"], "u1")
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(1)]))
    hashed = PerfectHash(ordered[first])
    slot = hashed.number(ordered[first])
    prints, docs, keeper = np.empty(len(first), "<u4"), np.empty(len(first), "u1"), np.empty(len(first), "<i8")
    prints[slot] = ordered[first, 1]
    docs[slot] = np.minimum(np.add.reduceat(counts[order], first, dtype=np.int64), 2)
    keeper[slot] = np.minimum.reduceat(owners[order], first)
    answers = []
    for batch, lines in zip(rows["batch"].to_pylist(), rows["lines"].to_pylist()):
        asked = np.frombuffer(lines, "<u8").reshape(-1, 2)
        at = hashed.number(asked)
        repeated = (docs[at] > 1) & (prints[at] == asked[:, 1].astype("<u4"))
        if repeated.any():
            answers.append((batch, asked[repeated].tobytes(), keeper[at[repeated]].tobytes()))
    columns = list(zip(*answers)) or [(), (), ()]
    return pa.table({"batch": pa.array(columns[0], pa.int64()), "lines": pa.array(columns[1], pa.binary()),
                     "keepers": pa.array(columns[2], pa.binary())})


def drop_repeated_lines(docs: DataFrame, shortest: int = 10, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """``docs`` without lines that an earlier document has, plus the columns
    ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without outer white space and ASCII case. Those of at
    least ``shortest`` code points that are in two documents or more stay
    only in the one with the smallest ``doc_id``, there each time they occur.
    A null or empty text is one empty line and stays as it is; rows that
    repeat an id count as one document, and rows without id as the last one.
    Columns already named like the new ones are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    size = docs.select(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    batches, shards = size // BATCH_BYTES + 1, size // SHARD_BYTES + 1
    columns = docs.columns
    batch = F.pmod(F.xxhash64(doc_id), F.lit(batches))
    dealt = docs.select(batch.alias("batch"), F.col(doc_id).cast("bigint").alias("doc"),
                        F.col(text).cast("binary").alias("body"),
                        F.struct(*[F.col(f"`{c}`") for c in columns if c != text]).alias("rest"))

    reports = dealt.groupBy("batch").applyInArrow(
        lambda rows: _report(rows, shards, shortest),
        "shard bigint, batch bigint, lines binary, owners binary, counts binary")
    answers = reports.groupBy("shard").applyInArrow(_answer, "batch bigint, lines binary, keepers binary")

    def without_repeats(rows: pa.Table, told: pa.Table) -> pa.Table:
        keys, keepers = b"".join(told["lines"].to_pylist()), b"".join(told["keepers"].to_pylist())
        keeper = dict(zip((keys[i:i + 16] for i in range(0, len(keys), 16)),
                          np.frombuffer(keepers, "<i8").tolist()))
        bodies, before, dropped = [], [], []
        for name, body in zip(rows["doc"].fill_null(NO_ID).to_pylist(), rows["body"].to_pylist()):
            lines = _lines(body)
            kept = [x for x in lines if keeper.get(_key(x, shortest), name) == name] if keeper else lines
            before.append(len(lines))
            dropped.append(len(lines) - len(kept))
            bodies.append(body if len(kept) == len(lines) else b"\n".join(kept))
        return pa.table({"body": pa.array(bodies, pa.binary()).cast(pa.string()), "rest": rows["rest"],
                         "n_lines": pa.array(before, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())})

    rest = dealt.schema["rest"].dataType.simpleString()
    cleaned = dealt.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        without_repeats, f"body string, rest {rest}, n_lines bigint, n_dropped bigint")
    return cleaned.select(*[F.col("body").alias(c) if c == text else F.col("rest")[c].alias(c) for c in columns],
                          "n_lines", "n_dropped")


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of what stays."""
    cleaned = drop_repeated_lines(read_texts(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
