"""Tokenized documents in compressed binary files, in ascending order of their ids.

A file is a row of groups. A group lists its documents with their token counts,
then holds their ids in blocks of the range coder, so writing and reading need
memory for one group: about a block's ids, or those of one longer document.
"""

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sapor.llm import files
from sapor.llm.bpe import Encoder
from sapor.llm.range_coder import BLOCK, decode_block, encode_block
from sapor.llm.worker import shared

MAGIC = b"token-ids 1\n"
#: Stands for a null document id.
NO_ID = -(1 << 63)


class LibraryEncoder(Encoder):
    """Encodes with the tokenizers library; runs that were met before are looked up."""

    def __init__(self, vocabulary: str, memo_entries: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__(vocabulary, memo_entries)
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.specials = None  # the library finds special tokens itself

    def encode_runs(self, runs: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        return [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in found]


def write_group(out, docs: list[tuple[int, np.ndarray]]) -> None:
    ids = np.concatenate([i for _, i in docs])
    listed = zlib.compress(np.array([(d, len(i)) for d, i in docs], "<i8").tobytes(), 1)
    blocks = [encode_block(ids[at : at + BLOCK]) for at in range(0, len(ids), BLOCK)]
    out.write(struct.pack("<III", len(listed), zlib.crc32(listed), len(blocks)) + listed)
    for block in blocks:
        out.write(struct.pack("<I", len(block)) + block)


def read_groups(stream) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(document id, token count) rows and all token ids of each group."""
    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("this isn't a file of token ids")
    while head := stream.read(12):
        size, checksum, blocks = struct.unpack("<III", head)
        listed = stream.read(size)
        if zlib.crc32(listed) != checksum:
            raise ValueError("a list of documents doesn't match its checksum")
        ids = [decode_block(stream.read(struct.unpack("<I", stream.read(4))[0])) for _ in range(blocks)]
        yield np.frombuffer(zlib.decompress(listed), "<i8").reshape(-1, 2), np.concatenate([np.zeros(0, "<u4"), *ids])


def write_tokens(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 1) -> DataFrame:
    """Encodes every whole text of (doc_id, text), adds ``end_id``, and writes files in ``folder``.

    Returns (file, part, n_tokens): files follow each other by ``part``. Null ids come
    first; a null text has the end id alone.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared(("library", vocabulary), lambda: LibraryEncoder(vocabulary))
        end = np.array([end_id], "<u4")
        out, name, part, total, size, held = None, "", 0, 0, 0, []
        for batch in batches:
            if out is None and len(batch):
                name, part = files.new_file(folder, ".ids"), batch.column("part")[0].as_py()
                out = files.create(name)
                out.write(MAGIC)
            texts = (t.as_py() for t in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                held.append((NO_ID if doc_id is None else doc_id, np.concatenate([np.frombuffer(ids, "<u4"), end])))
                size += len(held[-1][1])
                if size >= BLOCK:
                    write_group(out, held)
                    total, size, held = total + size, 0, []
        if out is not None:
            if held:
                write_group(out, held)
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "part": pa.array([part], pa.int32()), "n_tokens": [total + size]})

    return ordered.mapInArrow(write, "file string, part int, n_tokens long")


def read_tokens(written: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files; ``ids`` are little-endian unsigned 32-bit.

    ``start`` counts the ids of all documents before it, in all files.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = written.select("file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with files.read(name) as stream:
                    for docs, ids in read_groups(stream):
                        ends = docs[:, 1].cumsum()
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": pa.array(docs[:, 0], pa.int64(), mask=docs[:, 0] == NO_ID),
                            "start": start + ends - docs[:, 1],
                            "n_tokens": docs[:, 1],
                            "ids": pa.array([ids[e - n : e].tobytes() for e, n in zip(ends.tolist(), docs[:, 1].tolist(), strict=True)], pa.binary()),
                        })
                        start += len(ids)

    return placed.repartition(max(1, written.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def file_round_trip(docs: DataFrame, vocabulary: str, folder: str) -> DataFrame:
    """Writes all documents' tokens and reads them back: (doc_id, start, n_tokens, ids_crc32)."""
    written = write_tokens(docs, vocabulary, folder).checkpoint()
    return read_tokens(written).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
