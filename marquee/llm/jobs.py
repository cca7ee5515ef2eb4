"""Ready-made runs of the operators over the tables of a data folder.

Each takes ``(spark, data_dir)``, reads whole tables and returns one row per
document, page or hit, with digests in place of the bulky outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    bpe, context_tree, exact_search, html_text, jaccard_join, line_dedup, mixing, periodic_runs, personal_data, secret_scan, toxicity, whitening,
)
from marquee.llm.stages import keep


def table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one parquet table of the folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns)


def word_vocabulary(folder: str | None = None) -> str:
    """Path of the word-end vocabulary file in ``folder`` (default: TOKENIZER_DIR)."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def token_digests(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Encode and decode every document; count and digest its ids and decoded text."""
    path = vocabulary_file or word_vocabulary()
    coded = bpe.decode(bpe.encode(table(spark, data_dir, "documents", "doc_id", "text"), path).drop("text"), path)
    return coded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors, by whole-number inner product, of every hundredth vector."""
    rows = table(spark, data_dir, "embeddings", "vec_id", "embedding")
    rows = rows.where(exact_search.usable(F.col("embedding"))).select(
        "vec_id", exact_search.whole_components(F.col("embedding")).alias("vector"))
    return exact_search.top_k(rows.where(F.col("vec_id") % 100 == 0), rows, k)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = table(spark, data_dir, "documents", "doc_id", "source", "text")
    sized = keep(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    mixed = mixing.mix(sized, F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.extract(table(spark, data_dir, "pages", "page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of those in plain sight, and all spans."""
    found = secret_scan.scan(table(spark, data_dir, "documents", "doc_id", "text"))
    plain = F.filter("secrets", lambda s: s.layer == 0)
    count = lambda kind: F.size(F.filter("secrets", lambda s: (s.layer == 0) & (s.kind == kind))).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(span_text(plain), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, judged by a chain fitted on the labelled ones."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    labels = table(spark, data_dir, "labels", "doc_id", "quality", "toxic")
    chain = toxicity.fit(docs, labels, ["quality", "toxic"])
    return toxicity.predict(docs, chain).select("doc_id", "p_quality", "p_toxic", F.col("is_toxic"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.join(table(spark, data_dir, "documents", "doc_id", "text"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    return context_tree.score(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1)


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the checked spans, and all spans."""
    docs = table(spark, data_dir, "documents", "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    found = personal_data.find(docs, personal_data.fit(docs))
    count = lambda kind: F.size(F.filter("checked", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(span_text(F.col("checked")), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that at least ten documents share: line counts and a digest of the rest."""
    cleaned = line_dedup.drop_shared_lines(table(spark, data_dir, "documents", "doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """How often each document repeats itself: number and digest of its runs, the longest one, a digest of the collapsed text."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Every usable vector's place on the ``k`` leading components, in whole steps of 1/256."""
    rows = table(spark, data_dir, "embeddings", "vec_id", "embedding")
    usable = rows.where(exact_search.usable(F.col("embedding")))
    whole = usable.select("vec_id", exact_search.whole_components(F.col("embedding"), 256).alias("vector"))
    return whitening.whiten(whole, k).withColumn("deviation", F.col("deviation").cast("long"))
