"""Token ids of a corpus in entropy-coded files.

A token folder holds two Parquet tables: ``code``, one row with the bit length
of every id's Huffman code, and ``blocks``. A block is decoded without any
other: it has the packed ids of some whole documents, the bit position of every
256th id, the documents' ids and lengths, and how many ids its shard has before it. Blocks ordered by ``shard`` and
``block`` hold the documents in ascending order of their ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.llm.huffman import Code, code_lengths
from plantilla.llm.saved import saved
from plantilla.llm.token_cache import CachedEncoder
from plantilla.llm.words import pieces
from plantilla.workspace import checkpoint_root, run_dir

#: Ids in a block, a longer last document aside.
BLOCK_IDS = 1 << 20

_encoders: dict[int, CachedEncoder] = {}


def _encoder(definition: str) -> CachedEncoder:
    """One encoder for each worker process, kept from task to task."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = CachedEncoder(definition)
    return _encoders[key]


def packed_type(tokenizer: str) -> np.dtype:
    """How ids are packed between steps: little-endian, in 16 bits where all of the tokenizer's ids fit."""
    from tokenizers import Tokenizer

    highest = max(Tokenizer.from_str(tokenizer).get_vocab(with_added_tokens=True).values())
    return np.dtype("<u2" if highest < 1 << 16 else "<u4")


def encode_texts(docs: DataFrame, tokenizer: str, end_id: int | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of every whole text: the document's id, and ``ids`` packed in bytes (see ``packed_type``).

    ``tokenizer`` is the content of a tokenizers JSON file with a byte-level BPE
    model. ``end_id`` closes every document; a null or empty text has only that.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = packed_type(tokenizer)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for row, end, data, bounds in pieces(batch.column("text")):
                ids, counts = encoder.encode(data, bounds)
                if end_id is not None:
                    ids = np.insert(ids, np.cumsum(counts), end_id)
                    counts = counts + 1
                offsets = np.concatenate([[0], np.cumsum(counts)]) * kind.itemsize
                packed = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), end - row, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids.astype(kind))]
                )
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, end - row), packed.cast(pa.binary())], names=["id", "ids"])

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return texts.mapInArrow(rows, f"id {texts.schema['id'].dataType.simpleString()}, ids binary")


def _count_rows(kind: np.dtype):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            more = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), dtype=kind))
            if len(more) > len(counts):
                counts, more = more, counts
            counts[: len(more)] += more
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["token", "n"])

    return rows


def _block_rows(lengths: bytes, kind: np.dtype):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(np.frombuffer(lengths, dtype=np.uint8))
        ids, names, size, block, before = [], [], 0, 0, 0

        def packed() -> pa.RecordBatch:
            joined = np.frombuffer(b"".join(ids), dtype=kind)
            bits, checkpoints = code.encode(joined)
            sizes = np.array([len(x) // kind.itemsize for x in ids], dtype=np.int64)
            listed = pa.array([0, len(names)], pa.int32())
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([block]),
                    pa.array([before]),
                    pa.array([len(joined)]),
                    pa.array([bits]),
                    pa.ListArray.from_arrays(pa.array([0, len(checkpoints)], pa.int32()), pa.array(checkpoints)),
                    pa.ListArray.from_arrays(listed, pa.array(names, id_type)),
                    pa.ListArray.from_arrays(listed, pa.array(sizes)),
                ],
                names=["block", "before", "n_ids", "bits", "checkpoints", "documents", "sizes"],
            )

        for batch in batches:
            id_type = batch.column("id").type
            for name, own in zip(batch.column("id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                ids.append(own)
                names.append(name)
                size += len(own) // kind.itemsize
                if size >= BLOCK_IDS:
                    yield packed()
                    ids, names, size, block, before = [], [], 0, block + 1, before + size
        if names:
            yield packed()

    return rows


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all documents and write them to a token folder, in ascending order of their ids.

    Null ids come first; rows that share an id follow each other.
    """
    spark = docs.sparkSession
    kind = packed_type(tokenizer)
    encoded = saved(encode_texts(docs, tokenizer, end_id, id_col, text_col), "token-ids")
    found = encoded.select("ids").mapInArrow(_count_rows(kind), "token long, n long").groupBy("token").sum("n").toPandas()
    counts = np.zeros(int(found["token"].max()) + 1 if len(found) else 1, dtype=np.int64)
    counts[found["token"].to_numpy(dtype=np.int64)] = found["sum(n)"].to_numpy(dtype=np.int64)
    lengths = code_lengths(counts).tobytes()
    shards = max(encoded.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    id_type = encoded.schema["id"].dataType.simpleString()
    blocks = (
        encoded.repartitionByRange(shards, "id")
        .sortWithinPartitions("id", "ids")
        .mapInArrow(
            _block_rows(lengths, kind),
            f"block long, before long, n_ids long, bits binary, checkpoints array<long>, documents array<{id_type}>, sizes array<long>",
        )
    )
    blocks.select(F.spark_partition_id().alias("shard"), "*").write.option("compression", "uncompressed").parquet(f"{path}/blocks")
    spark.createDataFrame([(bytearray(lengths),)], "lengths binary").write.parquet(f"{path}/code")


def _decode_rows(lengths: bytes):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(np.frombuffer(lengths, dtype=np.uint8))
        for batch in batches:
            for i in range(batch.num_rows):
                block = {name: batch.column(name)[i] for name in batch.schema.names}
                ids = code.decode(block["bits"].as_py(), block["checkpoints"].values.to_numpy(), block["n_ids"].as_py())
                sizes = block["sizes"].values.to_numpy()
                ends = np.cumsum(sizes)
                raw = ids.astype("<u4").tobytes()
                offsets = np.concatenate([[0], ends]) * 4
                n = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, block["shard"].as_py(), dtype=np.int32)),
                        block["documents"].values,
                        pa.array(block["before"].as_py() + ends - sizes),
                        pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(raw)]).cast(pa.binary()),
                    ],
                    names=["shard", "id", "place", "ids"],
                )

    return rows


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Decode a token folder: the document's id, ``start`` (ids of all documents before it) and ``ids``, 32-bit little-endian integers packed in bytes."""
    lengths = bytes(spark.read.parquet(f"{path}/code").first()["lengths"])
    blocks = spark.read.parquet(f"{path}/blocks")
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("base"))
    id_type = blocks.schema["documents"].dataType.elementType.simpleString()
    decoded = blocks.mapInArrow(_decode_rows(lengths), f"shard int, id {id_type}, place long, ids binary")
    # one row for each task that wrote the files, so it is small enough to send everywhere
    return decoded.join(F.broadcast(shards), "shard").select(F.col("id").alias(id_col), (F.col("base") + F.col("place")).alias("start"), "ids")


def tokenizer_definition(folder: str, name: str = "byte_bpe_50k.json") -> str:
    return (Path(folder) / name).read_text(encoding="utf-8")


def token_file_index(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Write ``docs`` to token files, read them back, and give each document's place and checksum."""
    checkpoint_root(docs.sparkSession)
    path = run_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_definition(tokenizer_dir))
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def tokenized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's token ids lie in the corpus's token files, with their number and checksum."""
    return token_file_index(spark.read.parquet(f"{source_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
