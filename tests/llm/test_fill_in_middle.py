"""Fill-in-the-middle examples against a plain version of the same rule. All texts are made up."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import fill_in_middle as fim

TEXTS = [None, "", "a", "word", "Two words.", "Zwölf Boxkämpfer jagen Viktor, été — 日本語 😀!", " \n\t\x00 ", "holds <S> a marker", "<p> is none",
         "ends with <", "P> and S> and M>", "abc" * 9, "long text, " * 60000] + [f"Text {i}: some words\nand a line {i * i}" for i in range(150)]


def example(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    first, second = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)] + [(None, "no id", "x", 1), (3, "word", "x", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, form string, n int")


def test_examples_follow_the_draws(docs):
    got = sorted((tuple(r) for r in fim.fill_in_middle(docs).collect()), key=str)
    want = sorted(((d, *example(d, t)) for d, t, *_ in docs.collect()), key=str)
    assert got == want
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_texts_come_back_from_their_examples(docs):
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    got = sorted((str(r["doc_id"]), r["restored_sha256"]) for r in fim.example_digests(fim.fill_in_middle(docs)).collect())
    assert got == sorted((str(r["doc_id"]), digest(r["text"])) for r in docs.collect())


def test_shares_and_other_columns(spark, docs):
    renamed = docs.withColumnsRenamed({"doc_id": "key", "text": "body"}).withColumn("id", F.col("body"))
    none = fim.fill_in_middle(renamed, "key", "body", share=0)
    assert none.columns == ["key", "n", "form", "prefix_chars", "middle_chars", "output"]
    assert {r["form"] for r in none.select("form").collect()} == {"plain"}
    assert {r["form"] for r in fim.fill_in_middle(docs, suffix_first=100).select("form").collect()} == {"plain", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
