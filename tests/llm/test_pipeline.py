"""Every stage of the corpus pipeline on small made-up documents, odd ones among them."""

from __future__ import annotations

from collections import Counter
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from marquee.llm import bpe
from marquee.llm.jobs import word_vocabulary

#: Columns named like those that the operators add.
COLUMNS = "doc_id long, text string, source string, n_chars int, size string, copies string, p_toxic string, is_toxic string"


def documents(spark, texts, first=0):
    rows = [(first + i, t, f"s{i % 3}" if i % 4 else None, len(t or ""), "size", "copies", "p", "is") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def kept(df):
    assert {tuple(r[4:]) for r in df.collect()} <= {("size", "copies", "p", "is")}
    return Counter(r.doc_id for r in df.collect())


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Labels for made-up documents of which every odd one up to 200 is toxic."""
    folder = str(tmp_path_factory.mktemp("labels"))
    spark.range(120).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), (F.col("id") % 2).cast("int").alias("toxic")).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_toxic_documents_go(spark, data_dir):
    """The insult is made up for the test."""
    random.seed(1)
    texts = [" ".join(random.choices([f"w{n}ord" for n in range(200)], k=30) + ["grubface"] * (i % 2)) for i in range(200)]
    assert kept(pipeline.drop_toxic(spark, documents(spark, texts), data_dir)) == Counter(range(0, 200, 2))


def test_one_near_copy_stays(spark, data_dir):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents(spark, [None, text, text + " end", "another text of some words here", "", text])
    assert kept(pipeline.drop_near_copies(spark, docs, data_dir)) == Counter([0, 1, 3, 4])


def test_secrets_are_masked(spark, data_dir):
    """The credential is made up for the test."""
    got = pipeline.mask_secrets(spark, documents(spark, ["my password = hunter2hunter2 ok", None, "plain"]), data_dir).orderBy("doc_id").collect()
    assert [(r.text, r.n_chars) for r in got] == [("my [SECRET] ok", 14), (None, None), ("plain", 5)]


def test_mix_repeats_documents_up_to_twice(spark, data_dir):
    docs = documents(spark, ["one two three four"] * 300 + [None, ""])
    counts = kept(pipeline.mix_sources(spark, docs, data_dir))
    assert set(counts.values()) <= {1, 2} and abs(sum(n for i, n in counts.items() if i < 300) - 450) <= 4


def test_tokens_decode_to_the_text(spark, data_dir):
    """This vocabulary marks the end of a word."""
    coded = pipeline.encode_tokens(spark, documents(spark, ["one two", None, ""]), data_dir)
    assert "text" not in coded.columns
    assert [r.decoded for r in bpe.decode(coded, word_vocabulary()).orderBy("doc_id").collect()] == ["one</w> two</w>", "", ""]


def test_stages_take_empty_tables(spark, data_dir):
    docs = documents(spark, ["x"]).where("false")
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, data_dir).count() == 0
