"""Token records against the tokenizer, a plain reader of the format, and damaged files."""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopscope.llm.checksums import crc32c
from shopscope.llm.token_records import read_token_records, tokenizer_path, write_token_records
from tests.llm.texts import SCHEMA, documents, nothing

# Made-up texts with white space of all kinds before and after words, and the name of a special token.
ODD = ["a  b", " a", "a ", "  ", "x  y  z", "a 　b \u0085c", "<|endoftext|> hi<|endoftext|>", "it's we'll 's", "日本 語 тест ёж",
       "tab \t x\n\n y \r\n z", "é ́", "\U0001f600 \U0001f600", "1 22 333 ٣٤ ²", "word " * 100_000]


def test_checksum_equals_bitwise_one():
    def bitwise(data):
        register = 0xFFFFFFFF
        for byte in data:
            register ^= byte
            for _ in range(8):
                register = register >> 1 ^ (0x82F63B78 if register & 1 else 0)
        return register ^ 0xFFFFFFFF

    strings = [b"123456789", b"", *(os.urandom(n) for n in (1, 59, 60, 61, 124, 5000))]
    got = crc32c(np.frombuffer(b"".join(strings), dtype=np.uint8), [len(s) for s in strings])
    assert got.tolist() == [bitwise(s) for s in strings] and got[0] == 0xE3069283


def records_of(path):
    """The payloads of a record file, read front to back."""
    with open(path.removeprefix("file:"), "rb") as source:
        while header := source.read(12):
            payload = source.read(struct.unpack("<QI", header)[0])
            source.read(4)
            yield payload


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    docs, pairs = documents(spark)
    rows = [(i, t, None, "a", 1, "1", "h", "d") for i, t in zip([None, 3000, 3000, *range(4000, 5000)], ODD)]
    docs = docs.unionByName(spark.createDataFrame(rows, SCHEMA)).withColumn("start", F.lit(1)).withColumn("part", F.lit(1))
    folder = f"file:{tmp_path_factory.mktemp('records')}"
    return write_token_records(docs, tokenizer_path(), folder, file_bytes=20_000, part_bytes=50_000), pairs + [(r[0], r[1]) for r in rows]


def test_ids_equal_those_of_the_tokenizer(made):
    index, pairs = made
    encoder = Tokenizer.from_file(tokenizer_path())
    encoder.encode_special_tokens = True
    start, expected = 0, []
    for i, text in sorted(pairs, key=lambda p: (p[0] is not None, p[0])):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()), ids))
        start += len(ids)
    got = sorted((tuple(r) for r in read_token_records(index).collect()), key=lambda r: r[1])
    assert got == expected
    shuffled = read_token_records(index.orderBy(F.rand(1)).where("start % 2 = 0"), keep_ids=False)
    assert sorted(map(tuple, shuffled.collect()), key=lambda r: r[1]) == [r[:4] for r in expected if r[1] % 2 == 0]
    names = [r.file for r in index.select("file").distinct().collect()]
    assert len(names) > 2
    plain = sorted(len(p) // 2 for name in names for p in records_of(name))
    assert plain == sorted(r[2] for r in expected)


def test_damage_is_noticed(made, spark):
    index, _ = made
    row = index.where("n_tokens > 50").first()
    with open(row.file.removeprefix("file:"), "r+b") as target:
        target.seek(row.offset + 30)
        byte = target.read(1)
        target.seek(row.offset + 30)
        target.write(bytes([byte[0] ^ 1]))
    with pytest.raises(PythonException, match="DamagedRecord"):
        read_token_records(index).collect()
    assert read_token_records(index.where(F.col("file") != row.file)).count() > 0


def test_empty_table(spark, scratch):
    index = write_token_records(nothing(spark), tokenizer_path(), f"{scratch}/records")
    assert index.columns == ["doc_id", "file", "offset", "n_tokens", "start"]
    assert read_token_records(index).collect() == []
