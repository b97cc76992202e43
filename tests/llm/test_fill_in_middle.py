"""The fill-in-the-middle cut against a plain Python version."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from shopscope.llm.fill_in_middle import LINE, fill_in_middle, restored
from tests.llm.texts import SCHEMA, documents, nothing

# Made-up texts with markers, lone line feeds, wide characters and signs that mean something in patterns.
ODD = [None, "", "\n", "\n\n\n", "a", "a\n", "one\r\ntwo \n\x85three", "has <M> inside\nit", "<P", "<\nP>\n<<S\n", "$1 \\ ${prefix}\n\\$\n(x)*\n",
       "\U0001f600\n\U0001f600é\n\U0001f600", "line\n" * 60_000, "x" * 300_000, "k\n" * 7 + "end"]


def expected(doc_id, text, unit=LINE, seed=7, percent=100, spm_percent=50):
    text = text or ""
    units = re.findall(unit, text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    spm = h[3] % 100 < spm_percent
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), output


@pytest.mark.parametrize("options", [{}, {"seed": 3, "percent": 60, "spm_percent": 10, "unit": "[a-z]+|[^a-z]+"}])
def test_cut_equals_plain_version_and_can_be_undone(spark, options):
    texts = [*ODD, *ODD, "q\nr\ns\n"]
    ids = [*range(len(texts) - 3), None, None, 5]
    rows = [(i, t, None, "a", 1, "1", "h", "d") for i, t in zip(ids, texts)]
    made, pairs = documents(spark)
    table = spark.createDataFrame(rows, SCHEMA).unionByName(made).withColumn("n", F.lit("own")).withColumn("form", F.lit(1))
    got = fill_in_middle(table, **options).withColumn("text", restored(F.col("output"), F.col("form"))).collect()
    pairs = [*zip(ids, texts), *pairs]
    key = repr
    assert sorted((tuple(r)[:-1] for r in got), key=key) == sorted((expected(*p, **options) for p in pairs), key=key)
    assert sorted((r.text for r in got)) == sorted(t or "" for _, t in pairs)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(nothing(spark)).collect() == []
