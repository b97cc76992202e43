"""Brute-force, single-process versions of landed-file ingestion and upserts.

Used by tests to check the Spark jobs on small inputs: every file is parsed
with Python's csv module and checked field by field.
"""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import re

TX_HEADER = "TransactionID,CustomerID,TransactionDate,OrderValue,ItemsCount,Category"
CUST_HEADER = "CustomerID,Name,Email,SignupDate,Country"
_TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
_AMOUNT = re.compile(r"^-?\d{1,8}(\.\d{1,2})?$")
_INT = re.compile(r"^[+-]?\d+$")


def _ts(text):
    if not _TS.match(text):
        raise ValueError(text)
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def _split(line):
    rows = list(csv.reader([line], quotechar='"', doublequote=True, strict=True))
    return rows[0] if rows else []


def parse_files(lines, prefix, header, kinds):
    """lines: iterable of (file_name, line_number, line, received_at)."""
    files = {}
    for f, n, text, rec in lines:
        if f.startswith(prefix):
            files.setdefault(f, []).append((n, text, rec))
    accepted = []
    for f, rows in files.items():
        rows.sort()
        ok = any(n == 1 and text == header for n, text, _ in rows)
        out = []
        for n, text, rec in rows:
            if n == 1 or text == "":
                continue
            try:
                fields = _split(text)
            except csv.Error:
                ok = False
                continue
            if len(fields) != len(kinds):
                ok = False
                continue
            values = []
            for value, kind in zip(fields, kinds):
                if value == "":
                    values.append(None)
                    continue
                try:
                    if kind == "ts":
                        values.append(_ts(value))
                    elif kind == "dec":
                        if not _AMOUNT.match(value):
                            raise ValueError(value)
                        values.append(decimal.Decimal(value))
                    elif kind == "int":
                        if not _INT.match(value):
                            raise ValueError(value)
                        iv = int(value)
                        if not -2**31 <= iv < 2**31:
                            raise ValueError(value)
                        values.append(iv)
                    else:
                        values.append(value)
                except ValueError:
                    ok = False
                    break
            out.append((f, n, *values, rec))
        if ok:
            accepted.extend(out)
    return accepted


def ingest_transactions(lines):
    return parse_files(lines, "raw_transactions_", TX_HEADER, ["str", "str", "ts", "dec", "int", "str"])


def ingest_customers(lines):
    return parse_files(lines, "dim_customers_", CUST_HEADER, ["str", "str", "str", "ts", "str"])
