"""Byte-level BPE encoding and decoding with a SentencePiece model built from a rank file.

A rank file lists byte strings with their merge ranks.  Each byte is mapped to
one printable character, which turns the byte strings into SentencePiece
pieces; a piece scores minus its rank, so that SentencePiece merges in rank
order.  Texts are first split by the vocabulary's pattern and every part is
encoded by itself.  Decoding maps ids back to their byte strings.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from shopscope.llm.tables import read

#: The split pattern that the byte-level vocabularies were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words and parts that a worker remembers with their ids, and the longest such text.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 48

#: Characters 256 .. 511 stand for the bytes 0 .. 255: none of them is white space.
_BYTE_TO_CHAR = {b: chr(256 + b) for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file in rank order; ranks must run from 0 without gaps."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    by_rank = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(by_rank) != list(range(len(pairs))):
        raise ValueError(f"the ranks of {path} do not run from 0 without gaps")
    return [by_rank[rank] for rank in range(len(pairs))]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model whose piece ids are the ranks."""
    model = model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=token.decode("latin-1").translate(_BYTE_TO_CHAR), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    trainer, normaliser = model.trainer_spec, model.normalizer_spec
    trainer.model_type = model_pb2.TrainerSpec.BPE
    trainer.vocab_size = len(model.pieces)
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = len(tokens), -1, -1, -1
    normaliser.name = "identity"
    normaliser.add_dummy_prefix = normaliser.remove_extra_whitespaces = normaliser.escape_whitespaces = False
    return model.SerializeToString()


#: A space before a visible character always starts a new part, whatever surrounds it.
_WORD_START = re.compile(r" (?=\S)")


class Memo(dict):
    """Results of ``compute`` by its argument; a full memo starts anew."""

    def __init__(self, compute: Callable[[str], bytes]):
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class ByteBPE:
    """Encodes texts to little-endian 32-bit ids and decodes them again."""

    def __init__(self, tokens: list[bytes], model: bytes, pattern: str = SPLIT_PATTERN):
        self.tokens = tokens
        self.split = regex.compile(pattern).findall
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        self.parts = Memo(self._encode_part)
        self.words = Memo(lambda word: self._encode_split(" " + word))

    def _encode_part(self, part: str) -> bytes:
        mapped = part.encode().decode("latin-1").translate(_BYTE_TO_CHAR)
        return np.array(self.pieces(mapped), dtype="<u4").tobytes()

    def _encode_split(self, text: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, self.split(text)))

    def encode(self, text: str) -> bytes:
        first, *words = _WORD_START.split(text)
        return self._encode_split(first) + b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@functools.lru_cache(maxsize=2)
def _codec(tokens: tuple[bytes, ...], pattern: str) -> ByteBPE:
    """One codec for each vocabulary in a worker process, kept from task to task."""
    return ByteBPE(list(tokens), sentencepiece_model(list(tokens)), pattern)


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                     pattern: str = SPLIT_PATTERN, keep_ids: bool = True) -> DataFrame:
    """Token ids of every text, with digests that prove the round trip.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, if ``keep_ids``,
    ``token_ids`` (array of int).  A null or empty text has no tokens.  Every
    row gives one row, repeated ids included; other columns are ignored.  The
    rank file is read where the job is submitted and travels with the tasks.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(rank_file)))
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if keep_ids:
        schema += ", token_ids array<int>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokens.value, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):  # a few texts at a time bound what their ids take
                part = batch.slice(start, 256)
                ids = [codec.encode(text) if text else b"" for text in (x.as_py() for x in part.column(1))]
                columns = [
                    part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                    pa.array([hashlib.sha256(codec.decode(x)).hexdigest() for x in ids])]
                if keep_ids:
                    flat = np.frombuffer(b"".join(ids), dtype="<i4")
                    offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(offsets, flat))
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema.split(", ")])

    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def rank_file_path(folder: str | None = None) -> str:
    """The English byte-level vocabulary in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all ``documents`` of a folder."""
    return encode_documents(read(spark, folder, "documents"), rank_file_path(), keep_ids=False)
