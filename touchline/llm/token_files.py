"""Corpora as flat files of token ids that training jobs can memory-map.

A token corpus is a folder of parts, each of three flat little-endian files:

* ``<part>.ids``      unsigned integers, 16 bits wide if the vocabulary fits
  (else 32), the ids of all documents one after another;
* ``<part>.offsets``  64-bit positions in ``.ids`` where each document
  starts, and the end of the last one;
* ``<part>.docs``     64-bit document ids, in the same order;

and a ``manifest`` table with a row per part. Documents are in ascending order
within and across parts. A part doesn't need to know the ones before it: its
place in the whole corpus is the prefix sum of the sizes in the manifest.

A task writes under a name that no other attempt uses, and only the attempt
whose row reaches the manifest counts, so retried and doubled tasks do no harm.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import read_texts, stored, tokenizer_file
from touchline.llm.pieces import encoder, shared_definition
from touchline.session import scratch_folder

NO_ID = np.iinfo(np.int64).min     # stands for a null document id
READ_IDS = 4 << 20                 # ids handed on at a time when reading


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode column ``text`` of ``docs`` into a new token corpus in ``folder``
    (a path or URI that all executors reach) and return its manifest.

    Each document ends with ``end_id``; null texts are only that id. Rows
    without ``doc_id`` come first; repeated rows are all written. An empty
    table gives an empty manifest.
    """
    spark = docs.sparkSession
    definition = shared_definition(spark, tokenizer_path)

    def write(batches):
        coder = encoder(definition)
        width = "<u2" if max(coder.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        names, sizes = [], []
        with store.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batches:
                names.append(batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False))
                for ids, counts in coder.ids(batch["text"]):
                    ended = np.insert(ids.astype(width), np.cumsum(counts), end_id)
                    out.write(ended.tobytes())
                    sizes.append(counts + 1)
        if not sizes:
            store.delete_file(f"{root}/{name}.ids")
            return
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype("<i8")
        for kind, values in (("offsets", offsets), ("docs", np.concatenate(names).astype("<i8"))):
            with store.open_output_stream(f"{root}/{name}.{kind}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pylist([{
            "part": part, "name": name, "width": int(width[-1]),
            "n_docs": len(offsets) - 1, "n_tokens": int(offsets[-1])}])

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text") \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts = ordered.mapInArrow(write, "part bigint, name string, width bigint, n_docs bigint, n_tokens bigint")
    parts.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a token corpus: doc_id, start (ids of all documents
    before it), n_tokens, and ids as little-endian unsigned 32-bit integers."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.parquet(f"{folder}/manifest")
    based = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)

        def mapped(name, kind):
            if isinstance(store, fs.LocalFileSystem):
                return np.memmap(f"{root}/{name}", kind, "r")
            with store.open_input_file(f"{root}/{name}") as f:
                return np.frombuffer(f.read(), kind)

        for row in (r for b in batches for r in b.to_pylist()):
            ids = mapped(row["name"] + ".ids", f"<u{row['width']}")
            offsets, docs = mapped(row["name"] + ".offsets", "<i8"), mapped(row["name"] + ".docs", "<i8")
            first = 0
            while first < len(docs):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_IDS, "right")) - 1)
                bounds = offsets[first:last + 1]
                raw = ids[bounds[0]:bounds[-1]].astype("<u4").tobytes()
                at = pa.py_buffer(((bounds - bounds[0]) * 4).astype("<i4").tobytes())
                names = np.array(docs[first:last])
                yield pa.RecordBatch.from_arrays([
                    pa.array(names, mask=names == NO_ID),
                    pa.array(bounds[:-1] + row["base"]),
                    pa.array(np.diff(bounds)),
                    pa.Array.from_buffers(pa.binary(), last - first, [None, at, pa.py_buffer(raw)]),
                ], ["doc_id", "start", "n_tokens", "ids"])
                first = last

    spread = based.repartition(max(1, manifest.count()), "part")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_checksums(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as a token corpus, read it back, and return where
    each document lies with a checksum of its ids. The corpus is removed."""
    with scratch_folder(spark, "token-files") as target:
        write_token_files(read_texts(spark, folder, "documents"), target,
                          tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id=0)
        return stored(read_token_files(spark, target).select(
            "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))
