"""Texts, pages and vectors that are rare but must not stop a job or change its answers.  All are made up."""

import base64
import math
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopstream.llm import language, main_text, secret_scan, vector_search


@pytest.mark.parametrize("html, text", [
    ("<article><p>a<![foo[x]]>b</p></article>", "ab"),
    ("<article><p>one</p><!-- never closed <p>two</p></article>", "one"),
    ("<article><p>one</p><![CDATA[ <p>two</p></article>", "onetwo"),
    ("<article><p>A" + "&#" + "9" * 5000 + ";B &#" + "0" * 5000 + "65;</p></article>", "A�B A"),
    ("<article><p>x<!doctype><!></p></article>", "x"),
    ("<", None), ("<!", None), ("<a", None), ("</", None), ("&", None), ("", None),
])
def test_malformed_pages(html, text):
    found = main_text.main_text(main_text.page_parts(html), main_text.Weights())
    assert text is None or "".join(found.split()) == "".join(text.split())


def entropy(string, window):
    parts = [string[i : i + window] for i in range(len(string) - window + 1)]
    return max(-sum(p.count(c) / window * math.log2(p.count(c) / window) for c in set(p)) for p in parts)


def test_entropy_of_windows(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice("abcdefgh0123/+"[: rng.randint(1, 14)]) for _ in range(rng.randint(20, 70))) for _ in range(50)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", secret_scan.window_entropy(F.col("t")).alias("e")).collect()
    for r in rows:
        assert r["e"] == pytest.approx(entropy(r["t"], secret_scan.WINDOW), abs=1e-9)


def test_long_strings_are_scanned(spark):
    dashed = "ab-12-" * 30_000 + "x"
    image = base64.b64encode(random.Random(1).randbytes(750_000)).decode()
    docs = spark.createDataFrame([(1, dashed), (2, image), (3, image[: 100_000])], "doc_id long, text string")
    start = time.monotonic()
    found = {r["doc_id"]: r["spans"] for r in secret_scan.scan_secrets(docs).collect()}
    assert found[1] == [] and [(s["start"], s["end"]) for s in found[2]][0][0] >= 0 and found[3]
    assert time.monotonic() - start < 120


def test_signs_are_no_letters():
    column = pa.array(["½ ① Ⅷ 12", "", None, "é", "中", "a1"], pa.large_string())
    assert language._lettered(column).tolist() == [False, False, False, True, True, True]


def test_every_query_gets_its_neighbours(spark):
    rng = np.random.default_rng(2)
    near = rng.standard_normal(16)
    vectors = rng.standard_normal((3000, 16))
    vectors[:5] = near + 1e-3 * rng.standard_normal((5, 16))
    tiny = np.vstack([np.eye(6), -np.eye(6)])
    for table, asked in ((vectors, 5), (tiny, 12)):
        rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(table)], "vec_id long, embedding array<double>")
        found = vector_search.nearest_vectors(rows, rows.where(F.col("vec_id") < asked)).groupBy("query_id").count().collect()
        assert {r["query_id"]: r["count"] for r in found} == dict.fromkeys(range(asked), min(20, len(table) - 1))
