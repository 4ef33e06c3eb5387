"""Token files whose documents can be read one by one.

A file is a row of independent zstandard frames, one per document, followed
by two skippable frames: the documents' ids, and the seek table of the
public seekable format (sizes and a checksum for each frame).  Any zstandard
tool can read such a file; a reader that wants a few documents decompresses
only their frames.

Ids of a document are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import location, new_file_folder, stored
from quarry.llm.tokens import encoder

SEEK_TABLE, DOCUMENT_IDS, FOOTER = 0x184D2A5E, 0x184D2A50, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
#: Stands for a null document id in a file.
NO_ID = -(2**63)

_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Appends documents to an open binary stream; ``close`` adds the tables."""

    def __init__(self, out, level: int = 1):
        self.out = out
        self.pack = zstandard.ZstdCompressor(level=level)
        self.ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, data: bytes) -> None:
        packed = self.pack.compress(data)
        self.out.write(packed)
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.entries.append((len(packed), len(data), _checksum(data)))

    def close(self) -> None:
        ids = np.array(self.ids, "<i8").tobytes()
        self.out.write(struct.pack("<II", DOCUMENT_IDS, len(ids)) + ids)
        table = np.array([*self.entries, (len(ids) + 8, 0, 0)], _ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self.entries) + 1, HAS_CHECKSUMS, FOOTER)
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table) + len(footer)) + table + footer)


class FrameReader:
    """Reads documents from a seekable binary file of :class:`FrameWriter`."""

    def __init__(self, file):
        self.file = file
        file.seek(0, 2)
        end = file.tell()
        if end < 9:
            raise ValueError("not a token file")
        count, _, magic = struct.unpack("<IBI", self._at(end - 9, 9))
        if magic != FOOTER:
            raise ValueError("not a token file")
        size = count * _ENTRY.itemsize
        entries = np.frombuffer(self._at(end - 9 - size, size), _ENTRY)
        starts = np.concatenate([[0], np.cumsum(entries["packed"], dtype=np.int64)])
        self.ids = np.frombuffer(self._at(int(starts[-2]) + 8, int(entries["packed"][-1]) - 8), "<i8")
        self.entries, self.starts = entries[:-1], starts[:-1]
        self.unpack = zstandard.ZstdDecompressor()

    def _at(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def __len__(self) -> int:
        return len(self.entries)

    def document(self, i: int) -> bytes:
        """The ids of the ``i``-th document of the file."""
        packed, size, checksum = self.entries[i].tolist()
        data = self.unpack.decompress(self._at(int(self.starts[i]), packed), max_output_size=max(size, 1))
        if len(data) != size or _checksum(data) != checksum:
            raise ValueError(f"frame {i} is damaged")
        return data

    def find(self, doc_ids: Iterable[int]) -> Iterator[tuple[int, bytes]]:
        """Each wanted document that the file holds; no other frame is decompressed."""
        for i in np.flatnonzero(np.isin(self.ids, list(doc_ids))):
            yield int(self.ids[i]), self.document(int(i))


FILES = "part int, file string, documents long, tokens long"


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode ``doc_id, text`` and write one file per range of ids.

    Files are in ascending id order, null ids first; rows that share an id are
    ordered by text.  Null text is an empty document, which holds only
    ``end_id``.  Returns the list of files (part, file, documents, tokens);
    only files on it count, as a repeated task writes a file of its own.
    """
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        file = f"{folder}/{part:06d}-{uuid.uuid4().hex}.zst"
        writer = words = out = None
        for batch in batches:
            if writer is None:
                store, path = location(file)
                out, words = store.open_output_stream(path, compression=None), encoder(vocabulary)
                writer = FrameWriter(out)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                writer.add(doc_id, words.encode(text.as_py()) + end)
        if writer is not None:
            writer.close()
            out.close()
            tokens = sum(size for _, size, _ in writer.entries) // 4
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([file]), pa.array([len(writer.ids)]), pa.array([tokens])], names=["part", "file", "documents", "tokens"])

    ranges = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ranges.mapInArrow(write, FILES), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files, read back frame by frame:
    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of its ids)."""
    listed = files.orderBy("part").collect()  # one row per file
    starts = np.concatenate([[0], np.cumsum([f.tokens for f in listed], dtype=np.int64)])
    spark = files.sparkSession
    parts = spark.createDataFrame([(f.file, int(s)) for f, s in zip(listed, starts)], "file string, start long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, path = location(file)
                with store.open_input_file(path) as opened:
                    reader = FrameReader(opened)
                    sizes = reader.entries["size"].astype(np.int64) // 4
                    sums = np.fromiter((zlib.crc32(reader.document(i)) for i in range(len(reader))), np.int64, len(reader))
                before = start + np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays([pa.array(reader.ids, mask=reader.ids == NO_ID), pa.array(before), pa.array(sizes), pa.array(sums)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return parts.repartition(max(1, len(listed))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(docs: DataFrame, vocabulary: str, end_id: int = 0) -> DataFrame:
    """Write the documents' token files to a new shared folder and index them."""
    folder = new_file_folder(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, vocabulary, folder, end_id))
