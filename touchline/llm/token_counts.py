"""Token counts of whole documents, without materialising ids.

Documents are read in slices of a few MB. A slice lists its distinct pre-tokens
(runs of text between single spaces) once, and for each document which of them
it holds and how often. Lists are dealt out by a hash of the pre-token, so that
equal ones meet, and the tokenizers library counts every distinct pre-token of
the corpus once. The counts return to the slices, where each document sums up
frequency times count.

What is shuffled grows with the pre-tokens of slices, never with those of single
documents: the most frequent word occurs once per slice. Lists travel compressed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import read_texts, stored, tokenizer_file
from touchline.llm.pieces import SLICE_BYTES, batches_by_size, encoder, shared_definition

SHARE_BYTES = 32 << 20      # text whose pre-tokens one group counts, on average
COMPRESSED = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=9))


def _packed(values: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.record_batch([values], ["values"])
    with pa.ipc.new_stream(sink, batch.schema, options=COMPRESSED) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(packed: bytes) -> pa.Array:
    return pa.ipc.open_stream(packed).read_next_batch()["values"]


def _slices(batches, slice_bytes: int):
    """Arrow batches joined or cut to about ``slice_bytes`` of text each."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += pc.sum(pc.binary_length(batch["text"])).as_py() or 0
        if size >= slice_bytes:
            whole = pa.concat_batches(waiting)
            yield from (whole[a:b] for a, b in batches_by_size(whole["text"], slice_bytes))
            waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def _listed(definition: str, part: pa.RecordBatch, shares: int) -> dict:
    """A slice as one row: its distinct pre-tokens by share, and which of them
    each document holds how often. Both are sorted, which packs them well:
    ``held`` has the steps between the numbers of pre-tokens, counted on from
    one document to the next."""
    pieces, sizes, held, times = encoder(definition).frequencies(part["text"])
    texts = pieces.to_numpy(zero_copy_only=False)
    share = (pd.util.hash_array(texts, categorize=False) % shares).astype(np.int64)
    order = pc.sort_indices(pa.table({"share": share, "piece": pieces}), [("share", "ascending"), ("piece", "ascending")]).to_numpy()
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    used, first = np.unique(share[order], return_index=True)
    listed = pieces.take(pa.array(order))
    places = np.repeat(np.arange(len(sizes)) * len(order), sizes) + number[held]
    by_place = np.argsort(places)
    steps = np.diff(places[by_place], prepend=0)
    return {
        "lists": [{"share": int(s), "pieces": _packed(listed[a:b])} for s, a, b in zip(used, first, [*first[1:], len(order)])],
        "ids": part["id"].to_pylist(), "n_bytes": pc.fill_null(pc.binary_length(part["text"]), 0).to_pylist(),
        "sizes": sizes.tolist(), "held": _packed(pa.array(steps.astype("<u4"))), "times": _packed(pa.array(times[by_place].astype("<u4")))}


def _counted(definition: str, lists: pa.Table) -> pa.Table:
    """Tokens of the pre-tokens in each list of a share; those in several
    lists are counted once."""
    texts = [_unpacked(p) for p in lists["pieces"].to_pylist()]
    coded = pa.concat_arrays(texts).dictionary_encode()
    lengths = encoder(definition).lengths(coded.dictionary)[coded.indices.to_numpy()].astype("<u4")
    parts = np.split(lengths, np.cumsum([len(t) for t in texts])[:-1])
    return pa.table({"slice": lists["slice"], "share": lists["share"],
                     "counts": pa.array([_packed(pa.array(p)) for p in parts], pa.binary())})


def _summed(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Tokens of each document of one slice."""
    lengths = np.concatenate([_unpacked(c).to_numpy() for c in counts.sort_by("share")["counts"].to_pylist()]).astype(np.int64)
    row = documents.to_pylist()[0]
    held = np.cumsum(_unpacked(row["held"]).to_numpy(), dtype=np.int64) % len(lengths)
    times, sizes = _unpacked(row["times"]).to_numpy(), np.array(row["sizes"])
    return pa.table({"doc_id": pa.array(row["ids"], pa.int64()), "n_bytes": pa.array(row["n_bytes"], pa.int64()),
                     "n_tokens": np.add.reduceat(lengths[held] * times, np.cumsum(sizes) - sizes)})


def count_tokens(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
                 slice_bytes: int = SLICE_BYTES, share_bytes: int = SHARE_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    Begin, end and other special tokens are not added. Null and empty texts have
    0 of both. Each row gives one, also those without id or with a repeated one;
    other columns are ignored, and an empty table stays empty.
    """
    definition = shared_definition(docs.sparkSession, tokenizer_path)
    texts = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    shares = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // share_bytes + 1

    def cut(batches):
        for part in _slices(batches, slice_bytes):
            if len(part):
                yield pa.RecordBatch.from_pylist([_listed(definition, part, shares)], schema=SLICE)

    slices = stored(texts.mapInArrow(cut, "lists array<struct<share bigint, pieces binary>>, ids array<bigint>, "
                                          "n_bytes array<bigint>, sizes array<bigint>, held binary, times binary")
                    .withColumn("slice", F.monotonically_increasing_id()))
    counts = slices.select("slice", F.inline("lists")).groupBy("share").applyInArrow(
        lambda lists: _counted(definition, lists), "slice bigint, share bigint, counts binary")
    return slices.drop("lists").groupBy("slice").cogroup(counts.groupBy("slice")).applyInArrow(
        _summed, "doc_id bigint, n_bytes bigint, n_tokens bigint")


SLICE = pa.schema([
    ("lists", pa.list_(pa.struct([("share", pa.int64()), ("pieces", pa.binary())]))), ("ids", pa.list_(pa.int64())),
    ("n_bytes", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("held", pa.binary()), ("times", pa.binary())])


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over a context
    length of ``limit`` tokens."""
    counted = count_tokens(read_texts(spark, folder, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
