"""Fixity audit of replicated web archives with Merkle trees.

Pages are laid out as WARC records in archives of bounded size.  To compare two
replicas, every record is hashed with its offset; the hashes of an offset range
are combined into a leaf, neighbouring leaves into a wider range, and so on up
to one root per archive.  The audit compares the roots and goes down only
where they differ, so the records compared one by one are those in damaged
ranges.  There, records are matched by their WARC-Record-ID: if one changes its
length, all later ones of the archive move, but only that one is reported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.llm.tables import written

#: Bytes of an offset range at the lowest level, and ranges joined into one at each higher level.
LEAF_BYTES = 1 << 16
FAN_OUT = 16

#: Aimed size of an archive file.
ARCHIVE_BYTES = 64 << 20


#: WARC-Date of pages whose time of capture is not known.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def warc_records(pages: DataFrame, archive_bytes: int = ARCHIVE_BYTES, captured: Column | None = None) -> DataFrame:
    """``archive, offset, record``: ``pages`` (``page_id, url, html``) as WARC/1.1 resource records.

    Pages are dealt into archives by id and follow each other in the order of
    ids.  A null page has an empty body, a null address an empty target.
    ``captured`` is the time of capture in UTC, as text like ``UNKNOWN_DATE``,
    which stands where it is null or not given.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), F.coalesce(captured if captured is not None else F.lit(None), F.lit(UNKNOWN_DATE)),
        F.lit("\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    records = pages.select("page_id", F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary")).alias("record"))
    total = records.agg(F.sum(F.octet_length("record"))).first()[0] or 0
    archives = max(1, math.ceil(total / archive_bytes))
    order = Window.partitionBy("archive").orderBy("page_id", F.xxhash64("record"))
    return records.withColumn("archive", F.pmod(F.xxhash64("page_id"), F.lit(archives))).select(
        "archive", F.coalesce(F.sum(F.octet_length("record").cast("long")).over(
            order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"), "record")


def record_digests(records: DataFrame) -> DataFrame:
    """``archive, offset, bytes, id, content, digest`` per record.

    ``id`` is the WARC-Record-ID, or the offset where a record has none,
    ``content`` a hash of the record and ``digest`` one of offset and record.
    """
    head = F.substring_index(F.coalesce("record", F.lit("").cast("binary")).cast("string"), "\r\n\r\n", 1)
    name = F.nullif(F.regexp_extract(head, r"(?i)\nWARC-Record-ID:[ \t]*([^\r\n]+)", 1), F.lit(""))
    place = F.col("offset").cast("string")
    hashed = records.select("archive", "offset", F.coalesce(F.octet_length("record"), F.lit(0)).cast("long").alias("bytes"),
                            F.coalesce(name, place).alias("id"), F.sha2(F.coalesce("record", F.lit("").cast("binary")), 256).alias("content"))
    return hashed.withColumn("digest", F.sha2(F.concat_ws(":", place, "content"), 256))


def merkle_level(nodes: DataFrame, position: Column) -> DataFrame:
    """``archive, range, digest``: nodes joined into the ranges that ``position`` gives, in offset order."""
    children = F.array_sort(F.collect_list(F.struct(nodes.columns[1], "digest")))
    return nodes.groupBy("archive", position.alias("range")).agg(
        F.sha2(F.concat_ws(",", F.transform(children, lambda x: x["digest"])), 256).alias("digest"))


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that only one side has."""
    return left.select(*keys, F.col("digest").alias("left_digest")).join(
        right.select(*keys, F.col("digest").alias("right_digest")), keys, "full_outer").where(
        ~F.col("left_digest").eqNullSafe(F.col("right_digest")))


def audit_replicas(left: DataFrame, right: DataFrame, leaf_bytes: int = LEAF_BYTES, fan_out: int = FAN_OUT) -> DataFrame:
    """Records that differ between two replicas (``archive, offset, record``).

    Returns ``archive, offset, status, left_bytes, right_bytes, left_digest,
    right_digest``, where ``status`` is ``changed``, ``missing`` (only in the left
    replica) or ``extra`` (only in the right one).  ``offset`` is that of the left
    replica, for extra records that of the right one.  A record that only moved is
    not reported.  Records of an archive that share an id are matched in the order
    of their offsets.  Equal replicas, empty ones included, give no row.  Rows
    without an archive or an offset are ignored.
    """
    sides = [written(record_digests(x.where("archive is not null and offset is not null")), "fixity") for x in (left, right)]
    end = max((x.agg(F.max("offset")).first()[0] or 0) for x in sides)
    levels = [[written(merkle_level(x.select("archive", "offset", "digest"), F.floor(F.col("offset") / leaf_bytes)), "fixity")
               for x in sides]]
    ranges = end // leaf_bytes + 1
    while ranges > 1:
        levels.append([written(merkle_level(x, F.floor(F.col("range") / fan_out)), "fixity") for x in levels[-1]])
        ranges = -(-ranges // fan_out)

    damaged = _differing(*levels[-1], ["archive", "range"])
    for level in reversed(levels[:-1]):
        parents = damaged.select("archive", F.col("range").alias("parent"))
        below = [x.withColumn("parent", F.floor(F.col("range") / fan_out)).join(
            parents, ["archive", "parent"], "left_semi") for x in level]
        damaged = written(_differing(*below, ["archive", "range"]), "fixity")

    places = damaged.select("archive", "range")
    turn = Window.partitionBy("archive", "id").orderBy("offset", "content")  # an archive has a bounded size

    def suspects(records: DataFrame, side: str) -> DataFrame:
        inside = records.withColumn("range", F.floor(F.col("offset") / leaf_bytes)).join(places, ["archive", "range"], "left_semi")
        return inside.select("archive", "id", F.row_number().over(turn).alias("turn"), *[
            F.col(c).alias(f"{side}_{c}") for c in ("offset", "bytes", "content")])

    found = suspects(sides[0], "left").join(suspects(sides[1], "right"), ["archive", "id", "turn"], "full_outer").where(
        ~F.col("left_content").eqNullSafe(F.col("right_content")))
    status = F.when(F.col("right_content").isNull(), "missing").when(F.col("left_content").isNull(), "extra").otherwise("changed")
    return found.select(
        "archive", F.coalesce("left_offset", "right_offset").alias("offset"), status.alias("status"), "left_bytes", "right_bytes",
        F.col("left_content").alias("left_digest"), F.col("right_content").alias("right_digest"))
