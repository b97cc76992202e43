"""Token ids as length-delimited binary records with an offset index.

Every document becomes one record: the length of its ids in bytes (8 bytes), a
masked CRC-32C of the length (4), the ids, and a masked CRC-32C of the ids (4),
all little-endian.  This is the framing of TFRecord files, so their readers can
read the records.  Ids take two bytes each if the vocabulary allows it.

Documents are dealt into ranges of ids, each task writes files of bounded size,
and a separate index, a Parquet table, says where each record lies.  Reading
follows the index, so any part of it in any order, such as a shuffled epoch,
reads only its own records.  Files of tasks that were stopped and run again are
in no index.
"""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as files
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopscope.llm.checksums import crc32c, masked
from shopscope.llm.tables import read
from shopscope.session import work_dir

#: A task starts a new file beyond this size.
FILE_BYTES = 256 << 20

#: Text that is encoded, and records that are read, at a time.
PART_BYTES = 16 << 20

#: Distinct words that are encoded in one call.
JOINED_WORDS = 2000

_FRAME = np.dtype([("length", "<u8"), ("length_crc", "<u4")])

#: First bytes of characters that are surely visible: a space before one starts a new part of the text.
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = _VISIBLE[0xC3:0xE0] = True


class Codec:
    """Encodes many texts at once; every distinct word among them is encoded once."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]  # one character for each byte

    def _encode_words(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words one after another, and where each word's begin and how many they are.

        Words that start with a space are encoded many together: each starts a new part of the text anyway.
        The bytes that the tokens stand for tell where a word ends.
        """
        spaced = pc.match_substring_regex(words, r"^ [!-~\x{C0}-\x{7FF}]").to_numpy(zero_copy_only=False)
        order = np.append(np.flatnonzero(spaced), np.flatnonzero(~spaced))
        joined, data = int(spaced.sum()), words.take(pa.array(order))
        ends = np.cumsum(pc.binary_length(data).to_numpy())
        cuts = np.append(ends[:joined][JOINED_WORDS - 1::JOINED_WORDS], ends[max(joined - 1, 0):]).tolist()
        text = b"".join(data.cast(pa.large_binary()).to_pylist())
        encoded = self.tokenizer.encode_batch_fast(
            [text[a:b].decode() for a, b in zip([0, *cuts], cuts)], add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, dtype=np.uint32) for e in encoded])
        stops = np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1
        first, sizes = np.empty_like(stops), np.empty_like(stops)
        sizes[order] = np.diff(stops, prepend=0)
        first[order] = stops - sizes[order]
        return ids, first, sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids end."""
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", dtype=np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(texts), dtype=np.int64)
        starts = np.append((data[:-1] == 0x20) & _VISIBLE[data[1:]], False)
        starts[ends[:-1][np.diff(ends) > 0]] = True
        starts = np.append(np.flatnonzero(starts), len(data))
        words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)).dictionary_encode()
        ids, first, sizes = self._encode_words(words.dictionary)
        codes = words.indices.to_numpy()
        counts = sizes[codes]
        done = np.cumsum(counts)
        at = np.repeat(first[codes] - done + counts, counts)
        at += np.arange(done[-1])
        return ids[at], np.append(0, done)[np.searchsorted(starts, ends[1:])]


@functools.lru_cache(maxsize=2)
def _codec(tokenizer: str) -> Codec:
    """One codec for each vocabulary in a worker process, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    return Codec(tokenizer)


def _parts(sizes: np.ndarray, limit: int = PART_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbours whose sizes add up to ``limit`` at most; a larger one stands alone."""
    start = 0
    ends = np.cumsum(sizes)
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + limit, "right")))
        yield start, end
        start = end


def _length_checksums(lengths: np.ndarray) -> np.ndarray:
    return masked(crc32c(lengths.astype("<u8").view(np.uint8), np.full(len(lengths), 8)))


def _records(ids: np.ndarray, ends: np.ndarray, end_id: int, width: int) -> tuple[list[bytes], np.ndarray]:
    """One framed record for each text, and the number of its ids with ``end_id``."""
    counts = np.diff(ends, prepend=0) + 1
    payload = np.insert(ids, ends, end_id).astype(f"<u{width}").view(np.uint8)
    frames = np.empty(len(ends), dtype=_FRAME)
    frames["length"] = counts * width
    frames["length_crc"] = _length_checksums(counts * width)
    footers = masked(crc32c(payload, counts * width)).astype("<u4")
    stops = np.cumsum(counts) * width
    return [b"".join((frames[i].tobytes(), payload[stop - size:stop].tobytes(), footers[i].tobytes()))
            for i, (stop, size) in enumerate(zip(stops.tolist(), (counts * width).tolist()))], counts


def write_token_records(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0,
                        id_col: str = "doc_id", text_col: str = "text", file_bytes: int = FILE_BYTES,
                        part_bytes: int = PART_BYTES) -> DataFrame:
    """Write every text's token ids and ``end_id`` to ``folder`` and return the index.

    The index has one row per document, ``doc_id, file, offset, n_tokens, start``:
    where the record lies, its number of ids and that of all records before it.
    Records are in ascending order of ``doc_id``, null ids first; rows with the
    same id keep the order of the input.  A null or empty text has only ``end_id``.
    Special tokens in a text are encoded like other text, and none are added.
    Other columns are ignored.  The tokenizer must split texts before a space that
    precedes a visible character, as byte-level BPE vocabularies do.  ``folder`` must
    be a place that all executors can write to.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as source:
        text = source.read()
    tokenizer = spark.sparkContext.broadcast(text)
    width = 2 if max(Tokenizer.from_str(text).get_vocab_size() - 1, end_id) < 1 << 16 else 4
    records = f"{folder.rstrip('/')}/records"
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, part int, file string, offset long, n_tokens long, before long"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer.value)
        store, root = files.FileSystem.from_uri(records)
        store.create_dir(root, recursive=True)
        part, before, out, name, offset = TaskContext.get().partitionId(), 0, None, "", 0
        try:
            for batch in batches:
                sizes = pc.binary_length(batch.column(1).fill_null("")).to_numpy(zero_copy_only=False)
                for start, end in _parts(sizes, part_bytes):
                    if out is None or offset >= file_bytes:
                        if out is not None:
                            out.close()
                        name, offset = f"{part:06d}-{uuid.uuid4().hex}.tfrecord", 0
                        out = store.open_output_stream(f"{root}/{name}")
                    rows = batch.slice(start, end - start)
                    framed, counts = _records(*codec.encode(rows.column(1)), end_id, width)
                    lengths = np.array([len(x) for x in framed])
                    out.write(b"".join(framed))
                    yield pa.RecordBatch.from_arrays([
                        rows.column(0), pa.array(np.full(len(framed), part, dtype=np.int32)),
                        pa.array([f"{records}/{name}"] * len(framed)), pa.array(offset + np.cumsum(lengths) - lengths),
                        pa.array(counts), pa.array(before + np.cumsum(counts) - counts)],
                        [f.split()[0] for f in schema.split(", ")])
                    offset, before = offset + int(lengths.sum()), before + int(counts.sum())
        finally:
            if out is not None:
                out.close()

    ordered = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                          F.monotonically_increasing_id().alias("row")).repartitionByRange(
        "doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text")
    ordered.mapInArrow(write, schema).write.parquet(f"{folder.rstrip('/')}/written")
    written = spark.read.parquet(f"{folder.rstrip('/')}/written")

    # One row per task: few enough for a running total in one place.
    totals = written.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    index = written.join(bases, "part").select(
        "doc_id", "file", "offset", "n_tokens", (F.col("base") + F.col("before")).alias("start"))
    index.write.parquet(f"{folder.rstrip('/')}/index")
    return spark.read.parquet(f"{folder.rstrip('/')}/index")


class DamagedRecord(ValueError):
    """A record does not match its checksums or its index entry."""


def _payloads(data: bytes, offsets: np.ndarray, counts: np.ndarray, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the records at ``offsets`` of ``data``, one after another, and their width; checks every record."""
    raw = np.frombuffer(data, dtype=np.uint8)
    frames = raw[offsets[:, None] + np.arange(12)].copy().view(_FRAME)[:, 0]
    lengths = frames["length"].astype(np.int64)
    if not ((frames["length_crc"] == _length_checksums(lengths)).all()
            and ((lengths == 2 * counts).all() or (lengths == 4 * counts).all())
            and (offsets + lengths + 16 <= len(raw)).all()):
        raise DamagedRecord(f"{name} has a record whose length is not that of the index")
    ends = np.cumsum(lengths)
    payload = raw[np.repeat(offsets + 12 - (ends - lengths), lengths) + np.arange(ends[-1])]
    footers = raw[(offsets + 12 + lengths)[:, None] + np.arange(4)].copy().view("<u4")[:, 0]
    if (footers != masked(crc32c(payload, lengths))).any():
        raise DamagedRecord(f"{name} has a record that does not match its checksum")
    return payload.view(f"<u{lengths[0] // counts[0]}").astype("<u4"), np.cumsum(counts)


def read_token_records(index: DataFrame, keep_ids: bool = True) -> DataFrame:
    """The records that ``index`` (all of an index, or any rows of it in any order) points to.

    Returns ``doc_id, start, n_tokens, ids_crc32`` (CRC-32 of the ids as little-endian
    unsigned 32-bit integers) and, if ``keep_ids``, ``token_ids`` (array of int).
    Raises ``DamagedRecord`` if a record does not match its checksums.
    """
    id_type = index.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long" + (", token_ids array<int>" if keep_ids else "")

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            names = batch.column(1).to_pylist()
            offsets, counts = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            # Neighbours in a file are read together: a stretch ends where the next record is not just behind.
            behind = np.isin(offsets[1:] - offsets[:-1], (2 * counts[:-1] + 16, 4 * counts[:-1] + 16))
            same = np.array([a == b for a, b in zip(names, names[1:])], dtype=bool)
            for lo, hi in zip([0, *(np.flatnonzero(~(behind & same)) + 1)], [*(np.flatnonzero(~(behind & same)) + 1), len(names)]):
                for start, end in ((lo + a, lo + b) for a, b in _parts(4 * counts[lo:hi])):
                    if names[start] != name:
                        name = names[start]
                        store, path = files.FileSystem.from_uri(name)
                        source = store.open_input_file(path)
                    size = int(offsets[end - 1] - offsets[start] + 4 * counts[end - 1] + 16)
                    ids, ends = _payloads(source.read_at(size, int(offsets[start])), offsets[start:end] - offsets[start],
                                          counts[start:end], name)
                    columns = [batch.column(0).slice(start, end - start), batch.column(4).slice(start, end - start),
                               batch.column(3).slice(start, end - start),
                               pa.array([zlib.crc32(ids[b - n:b]) for b, n in zip(ends.tolist(), counts[start:end].tolist())], pa.int64())]
                    if keep_ids:
                        columns.append(pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.view("<i4")))
                    yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema.split(", ")])

    return index.select("doc_id", "file", "offset", "n_tokens", "start").mapInArrow(follow, schema)


def tokenizer_path(folder: str | None = None) -> str:
    """The English byte-level tokenizer in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_document_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``documents`` of a folder as token records and read every record back."""
    index = write_token_records(read(spark, folder, "documents"), tokenizer_path(), work_dir(spark, "token_records"))
    return read_token_records(index, keep_ids=False)
