"""Vector best-fit packing of token pieces into training sequences.

A sequence has three capacities: tokens, documents, and attention cost (the
sum of squared piece lengths). What a piece takes of each depends on its
length alone, so all pieces of one length are alike, and the packer works on
the histogram of lengths: at most one row per possible length, however many
pieces there are. It fills one sequence after another, each time choosing
the length that fits every residual capacity and scores best against them,
and repeats the resulting pattern while enough pieces of each length are left.

The pieces then look their places up: the k-th piece of a length takes the
k-th place reserved for that length. They are numbered in small hashed groups
whose sizes are summed first, so a length that a third of all pieces have is
still spread over many tasks.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import read_texts, spare_name, stored, tokenizer_file
from touchline.llm.pieces import encoder, shared_definition


def best_fit_patterns(counts: dict[int, int], tokens: int, documents: int, attention: int,
                      weights=(1.0, 0.1, 0.1), score: str = "dot"):
    """Patterns that pack ``counts`` (length -> number of pieces).

    Returns a list of (lengths in one sequence, number of such sequences).
    ``score`` is ``"dot"`` (largest weighted dot product of a piece's demand
    and the residual capacity) or ``"norm"`` (smallest weighted norm of what
    would be left). Ties go to the longer piece. A length that alone exceeds
    a capacity is an error.
    """
    length = np.array(sorted((n for n, c in counts.items() if c), reverse=True), np.int64)
    left = np.array([counts[int(n)] for n in length], np.int64)
    capacity = np.array([tokens, documents, attention], np.int64)
    demand = np.stack([length, np.ones_like(length), length * length], 1)
    if (demand > capacity).any():
        raise ValueError("a piece is larger than a sequence")
    share, weight = demand / capacity, np.array(weights)
    patterns = []
    first = 0
    while first < len(length):
        if not left[first]:
            first += 1
            continue
        chosen, residual = [first], capacity - demand[first]
        used = np.zeros_like(left)
        used[first] = 1
        while True:
            fits = (demand <= residual).all(1) & (left > used)
            if not fits.any():
                break
            rest = residual / capacity
            value = share @ (weight * rest) if score == "dot" else -((rest - share) ** 2 @ weight)
            best = int(np.argmax(np.where(fits, value, -np.inf)))
            chosen.append(best)
            used[best] += 1
            residual = residual - demand[best]
        times = int((left[used > 0] // used[used > 0]).min())
        left -= used * times
        patterns.append(([int(length[i]) for i in chosen], times))
    return patterns


def places(patterns):
    """For each length: sorted first ranks, and the sequence and offset of
    the piece with that rank; following ranks take the following sequences."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for lengths, times in patterns:
        offset = 0
        for n in lengths:
            rank = taken.get(n, 0)
            found.setdefault(n, []).append((rank, sequence, offset))
            taken[n] = rank + times
            offset += n
        sequence += times
    return {n: np.array(rows, np.int64) for n, rows in found.items()}


def pack(pieces: DataFrame, tokens: int = 1024, documents: int | None = None,
         attention: int | None = None, length: str = "length", **scoring) -> DataFrame:
    """``pieces`` with the columns ``sequence_id`` and ``offset`` added.

    Every piece gets a place; offsets within a sequence run gapless from 0.
    ``documents`` and ``attention`` default to limits that no sequence of
    ``tokens`` tokens can exceed. Pieces whose ``length`` is null or 0 take
    no room: both columns are null for them. Input columns with the names of
    the new ones are replaced; repeated rows each get a place of their own.
    The pieces are stored once, so costly input isn't computed again.
    """
    pieces = pieces.drop("sequence_id", "offset")
    sized = F.coalesce(F.col(length), F.lit(0)).cast("bigint")
    salt, rank, base, spot = (spare_name(pieces, n) for n in ("salt", "rank", "base", "spot"))
    kept = stored(pieces.withColumn(salt, (F.rand(7) * (1 << 62)).cast("bigint")))
    # As many groups as pieces in a group, so neither outgrows a task.
    group = F.pmod(F.col(salt), F.lit(isqrt(kept.count()) + 1))

    # The histogram: one row per length and group, summed up per length.
    sizes = kept.groupBy(sized.alias("n"), group.alias("g")).count()
    ahead = Window.partitionBy("n").orderBy("g").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("n", "g", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias(base))
    counts = {r["n"]: r["total"] for r in
              sizes.filter("n > 0").groupBy("n").agg(F.sum("count").alias("total")).collect()}
    table = places(best_fit_patterns(counts, tokens, documents or tokens,
                                     attention or tokens * tokens, **scoring))
    reserved = pieces.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        n, k = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        sequence, offset = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
        for one in np.unique(n[n > 0]):
            rows, at = np.flatnonzero(n == one), reserved.value[int(one)]
            first = at[np.searchsorted(at[:, 0], k[rows], "right") - 1]
            sequence[rows], offset[rows] = first[:, 1] + k[rows] - first[:, 0], first[:, 2]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)],
                                          ["sequence_id", "offset"])

    order = Window.partitionBy(sized, group).orderBy(salt)
    ranked = kept.withColumn(rank, F.row_number().over(order) - 1)
    based = ranked.join(bases, (sized == bases["n"]) & (group == bases["g"]))
    placed = based.withColumn(spot, place(sized, F.col(rank) + F.col(base)))
    return placed.select(*[F.col(f"`{c}`") for c in pieces.columns],
                         *[F.when(sized > 0, F.col(spot)[c]).alias(c) for c in ("sequence_id", "offset")])


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, tokens: int = 1024) -> DataFrame:
    """Documents as pieces of at most ``tokens`` ids: doc_id, piece, start,
    length and ids (little-endian unsigned 32-bit integers).

    Each document ends with ``end_id``; a null text is only that id. Only
    documents longer than a piece are cut, and then the first piece takes
    the remainder, so all others are full.
    """
    definition = shared_definition(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        end = np.array([end_id], "<u4").tobytes()
        out = []
        for ids, counts in encoder(definition).ids(texts):
            raw, stop = memoryview(ids.astype("<u4", copy=False)).cast("B"), np.cumsum(counts) * 4
            out += [bytes(raw[b - 4 * n:b]) + end for b, n in zip(stop.tolist(), counts.tolist())]
        return pa.array(out, pa.binary())

    whole = docs.select("doc_id", encoded("text").alias("all"))
    size = (F.octet_length("all") / 4).cast("bigint")
    first = F.pmod(size - 1, F.lit(tokens)) + 1
    last = F.floor((F.col("size") - F.col("first")) / tokens)
    cut = whole.select("all", "doc_id", size.alias("size"), first.alias("first")).select(
        "all", "doc_id", "first", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("pos"))
    start = F.when(F.col("pos") == 0, 0).otherwise(F.col("first") + (F.col("pos") - 1) * tokens)
    length = F.when(F.col("pos") == 0, F.col("first")).otherwise(tokens)
    return cut.select("doc_id", F.col("pos").alias("piece"), start.cast("bigint").alias("start"),
                      length.cast("bigint").alias("length"), "all").select(
        "doc_id", "piece", "start", "length",
        F.expr("substring(all, cast(start * 4 + 1 as int), cast(length * 4 as int))").alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens: where each
    piece lies, with a checksum of its ids."""
    pieces = token_pieces(read_texts(spark, folder, "documents"),
                          tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
