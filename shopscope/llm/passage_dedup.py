"""Removing every byte of a passage that an earlier document has, by phrases that the text itself delimits.

A passage is a string of ``length`` bytes.  Rolling hashes of short byte
strings act as triggers: the least one in a passage decides to which phrase the
passage belongs, so equal passages belong to phrases with the same trigger
wherever they stand.  The phrases of a task form its dictionary: of equal ones
only that of the smallest document goes on, the later copies are settled at
once.  Phrases are then dealt by trigger, and within each deal the suffixes of
the phrases are ordered (by a hash of their first ``length`` bytes), which puts
equal passages side by side and shows which document had each first.

Deals and text blocks are sized by the bytes of the corpus, so tasks stay the
same size as it grows, and a phrase that every document has travels once per
task and not once per document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.byte_arrays import BYTE_CODES, concatenated, mix, powers, utf8_buffers
from shopscope.llm.tables import read

#: Bytes of a passage and of a trigger.
PASSAGE = 50
TRIGGER = 8

#: Text bytes worked on at once, bytes whose phrases are sent off together, per deal, and per block of texts.
STEP_BYTES = 1 << 19
DICTIONARY_BYTES = 8 << 20
DEAL_BYTES = 1 << 20
BLOCK_BYTES = 8 << 20

_BASE = 0x9E3779B97F4A7C17
_POSITION = np.uint64((1 << 26) - 1)


class RollingHash:
    """64-bit hashes of any substring of an array of bytes, from one running sum."""

    _ups = _downs = np.zeros(0, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) > len(self._ups):
            RollingHash._ups = powers(_BASE, len(data))
            RollingHash._downs = powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * self._ups[:len(data)], out=self.total[1:])

    def windows(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position on."""
        n = max(0, len(self.total) - length)
        out = self.total[length:] - self.total[:n]
        out *= self._downs[:n]
        return mix(out)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self._downs[starts] + (ends - starts).astype(np.uint64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, start, passages, trigger, content hash) of each phrase of the texts in ``data``.

    A phrase covers neighbouring passages with the same trigger; it ends with
    the last byte of its last passage.  Passages do not cross texts.
    """
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    rolling = RollingHash(data)
    size = min(TRIGGER, length)
    triggers = rolling.windows(size)
    placed = (triggers & ~_POSITION) | np.arange(len(triggers), dtype=np.uint64)
    chosen = (sliding_min(placed, length - size + 1) & _POSITION).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(chosen)]
    inside = np.arange(len(chosen)) + length <= offsets[1:][text]
    new = np.ones(len(chosen) + 1, bool)
    new[1:-1] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(new)
    starts, ends = edges[:-1], edges[1:]
    valid = inside[starts]
    starts, ends = starts[valid], ends[valid]
    return (text[starts], starts, ends - starts, triggers[chosen[starts]],
            rolling.spans(starts, ends + length - 1))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (sizes[0] numbers), then those from starts[1] on, and so forth."""
    total = np.cumsum(sizes)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - total + sizes, sizes)


def spread(ids: np.ndarray) -> np.ndarray:
    """Scrambled ids (xorshift), so that ids at regular distances fall into all blocks alike."""
    x = ids.astype(np.uint64)
    x ^= x << np.uint64(13)
    x ^= x >> np.uint64(7)
    x ^= x << np.uint64(17)
    return (x >> np.uint64(1)).astype(np.int64)


def spread_column(ids: Column) -> Column:
    """``spread`` as a column."""
    x = ids.bitwiseXOR(F.shiftleft(ids, 13))
    x = x.bitwiseXOR(F.shiftrightunsigned(x, 7))
    x = x.bitwiseXOR(F.shiftleft(x, 17))
    return F.shiftrightunsigned(x, 1)


def _pack(*arrays: np.ndarray) -> list[bytes]:
    return [zstandard.compress(np.ascontiguousarray(a).tobytes(), 6) for a in arrays]


def _unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return concatenated((np.frombuffer(zstandard.decompress(x), dtype) for x in column.to_pylist()), dtype)


def passage_hashes(counts: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """The hash of every passage of these phrases, worked out for ``STEP_BYTES`` of their text at a time."""
    ends, done = np.cumsum(counts + length - 1), np.cumsum(counts)
    hashes = np.empty(done[-1] if len(done) else 0, np.uint64)
    i = 0
    while i < len(counts):
        low, filled = (int(ends[i - 1]), int(done[i - 1])) if i else (0, 0)
        j = max(i + 1, int(np.searchsorted(ends, low + STEP_BYTES, side="right")))
        begins = ends[i:j] - (counts[i:j] + length - 1) - low
        hashes[filled:done[j - 1]] = RollingHash(text[low:ends[j - 1]]).windows(length)[ranges(begins, counts[i:j])]
        i = j
    return hashes


def first_seen(docs: np.ndarray, starts: np.ndarray, counts: np.ndarray, text: np.ndarray,
               length: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, start) of every passage in these phrases that a smaller document also has."""
    hashes = passage_hashes(counts, text, length)
    ordered = np.sort(hashes)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    del ordered
    seen = np.zeros(1 << 22, bool)
    seen[repeated >> np.uint64(42)] = True
    some = np.flatnonzero(seen[hashes >> np.uint64(42)])  # a first sieve: most passages are unique
    key = hashes[some]
    del hashes, repeated
    done = np.cumsum(counts)
    phrase = np.searchsorted(done, some, side="right")
    owner, place = docs[phrase], starts[phrase] + some - (done - counts)[phrase]
    del some, phrase
    order = np.lexsort((owner, key))
    key, owner, place = key[order], owner[order], place[order]
    new = np.concatenate(([True], key[1:] != key[:-1])) if len(key) else np.zeros(0, bool)
    later = owner > owner[new][np.cumsum(new) - 1]
    return owner[later], place[later]


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans as sorted maximal runs."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(starts) + 1, bool)
    new[1:-1] = starts[1:] > reach[:-1]
    edges = np.flatnonzero(new)
    return starts[edges[:-1]], reach[edges[1:] - 1]


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE, keep_text: bool = True) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    ``docs`` needs an integer ``doc_id`` and ``text``, which is taken as UTF-8
    bytes; null is empty.  Strings are judged on the input, not on what is left.
    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and, if
    ``keep_text``, ``kept`` (binary, as a cut may split a character).  Ids should
    be unique: texts under one id count as one document and are cut at the
    same places.  A null id comes after all others.
    """
    last_id = (1 << 63) - 1
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last_id)).alias("id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    deals, blocks = (math.ceil(total / size) | 1 for size in (DEAL_BYTES, BLOCK_BYTES))  # odd: no pattern of powers of two

    def spans_by_block(owners: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple]:
        block = spread(owners) % blocks
        order = np.argsort(block, kind="stable")
        edges = np.flatnonzero(np.diff(block[order], prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            part = order[a:b]
            yield int(block[part[0]]), *_pack(owners[part], starts[part].astype(np.uint32), ends[part].astype(np.uint32))

    def send(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        """The dictionary of the phrases so far, one row per deal, and copies that are settled already."""
        ids, starts, counts, triggers, content = (np.concatenate(x) for x in list(zip(*parts))[:5])
        text = np.concatenate([x[5] for x in parts])
        sizes = counts + length - 1
        begins = np.cumsum(sizes) - sizes
        order = np.lexsort((ids, content))
        new = np.concatenate(([True], content[order][1:] != content[order][:-1]))
        copies = np.zeros(len(ids), bool)
        copies[order] = ids[order] > ids[order][new][np.cumsum(new) - 1]
        deal = (triggers % np.uint64(deals)).astype(np.int64)
        by_deal = np.lexsort((ids, deal))
        edges = np.flatnonzero(np.diff(deal[by_deal], prepend=-1, append=-1))
        rows = []
        for a, b in zip(edges[:-1], edges[1:]):
            part = by_deal[a:b]
            own, known = part[~copies[part]], part[copies[part]]
            rows.append((int(deal[part[0]]), *_pack(
                np.diff(ids[own], prepend=0), starts[own].astype(np.uint32), counts[own].astype(np.uint16),
                text[ranges(begins[own], sizes[own])], ids[known], starts[known].astype(np.uint32),
                (starts + sizes)[known].astype(np.uint32))))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], deal_columns)

    deal_columns = ["deal", "ids", "starts", "counts", "text", "known_ids", "known_starts", "known_ends"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for data, offsets in utf8_buffers(batch.column(1)):
                low, end = int(offsets[0]), int(offsets[-1])
                while end - low >= length:  # steps overlap, so that each passage is whole in exactly one of them
                    high = min(end, low + STEP_BYTES)
                    a = int(np.searchsorted(offsets, low, side="right")) - 1
                    b = int(np.searchsorted(offsets, high, side="left"))
                    step = np.clip(offsets[a:b + 1], low, high) - low
                    row, start, count, trigger, content = phrases(data[low:high], step, length)
                    if len(row):
                        text = data[low:high][ranges(start, count + length - 1)]
                        parts.append((ids[a + row], start + low - offsets[a + row], count, trigger, content, text))
                        held += high - low
                    if held >= DICTIONARY_BYTES:
                        yield from send(parts)
                        parts, held = [], 0
                    low = high - length + 1 if high < end else end
        if parts:
            yield from send(parts)

    def settle(deal: pa.Table) -> pa.Table:
        ids = concatenated((np.cumsum(np.frombuffer(zstandard.decompress(x), np.int64)) for x in deal["ids"].to_pylist()), np.int64)
        owners, starts = first_seen(ids, _unpack(deal["starts"], np.uint32).astype(np.int64),
                                    _unpack(deal["counts"], np.uint16).astype(np.int64), _unpack(deal["text"], np.uint8), length)
        order = np.lexsort((starts, owners))
        owners, starts = owners[order], starts[order]
        new = np.ones(len(owners) + 1, bool)
        new[1:-1] = (owners[1:] != owners[:-1]) | (starts[1:] > starts[:-1] + 1)
        edges = np.flatnonzero(new)
        found = list(spans_by_block(
            np.concatenate((owners[edges[:-1]], _unpack(deal["known_ids"], np.int64))),
            np.concatenate((starts[edges[:-1]], _unpack(deal["known_starts"], np.uint32))),
            np.concatenate((starts[edges[1:] - 1] + length, _unpack(deal["known_ends"], np.uint32)))))
        columns = list(zip(*found)) or [()] * 4
        return pa.table([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                        ["block", "ids", "starts", "ends"])

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *(["kept"] if keep_text else [])]

    def cut(block: pa.Table, spans: pa.Table) -> pa.Table:
        owners = _unpack(spans["ids"], np.int64)
        order = np.argsort(owners, kind="stable")
        owners = owners[order]
        starts, ends = (_unpack(spans[c], np.uint32).astype(np.int64)[order] for c in ("starts", "ends"))
        rows = []
        for own, text in zip(block["id"].to_pylist(), block["text"].to_pylist()):
            a, b = np.searchsorted(owners, [own, own + 1] if own < last_id else [own, own], side="left")
            b = len(owners) if own == last_id else b
            first, last = merged(np.minimum(starts[a:b], len(text)), np.minimum(ends[a:b], len(text)))
            edges = [0, *np.stack((first, last), axis=1).ravel().tolist(), len(text)]
            kept = b"".join(text[i:j] for i, j in zip(edges[::2], edges[1::2]))
            rows.append((None if own == last_id else own, len(text), len(text) - len(kept), len(first),
                         hashlib.sha256(kept).hexdigest(), kept)[:len(names)])
        kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        return pa.table([pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [()] * len(names), kinds)], names)

    dealt = texts.mapInArrow(parse, "deal long, ids binary, starts binary, counts binary, text binary, "
                                    "known_ids binary, known_starts binary, known_ends binary")
    spans = dealt.groupBy("deal").applyInArrow(settle, "block long, ids binary, starts binary, ends binary")
    block = (spread_column(F.col("id")) % F.lit(blocks)).cast("long").alias("block")
    kept = ", kept binary" if keep_text else ""
    return texts.select("id", "text", block).groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(
        cut, f"doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string{kept}")


def dedup_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and digests of all ``documents`` of a folder without the passages that earlier ones have."""
    return remove_repeated_passages(read(spark, folder, "documents"), keep_text=False)
