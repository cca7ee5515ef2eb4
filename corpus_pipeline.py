"""From raw documents to training tokens, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept. ``run`` writes every stage's rows to the cluster's shared
folder and reads them back for the next one.

Documents with null or empty texts, without an id or a source, and empty tables
pass through all stages; each stage's docstring says what it does with them.
Extra columns keep their values whatever they are called, except that the last
stage puts ``token_ids`` and ``n_tokens`` in place of columns of these names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, jaccard_join, mixing, secret_scan, toxicity
from marquee.llm.jobs import table, word_vocabulary
from marquee.llm.stages import keep


def _set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """The used columns beside all others in one, and how to get the former columns back.

    Operators that add columns can then not touch one of the same name.
    """
    others = [c for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*others).alias("__others")), [F.col(c) if c in used else F.col("__others")[c].alias(c) for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain does not call toxic; those without words stay if most labelled ones are clean."""
    chain = toxicity.fit(docs, table(spark, data_dir, "labels", "doc_id", "quality", "toxic"), ["quality", "toxic"])
    used, columns = _set_aside(docs, "text")
    return toxicity.predict(used, chain).where(~F.col("is_toxic")).select(*columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest id, of every group linked by shared word runs; texts without words all stay."""
    return jaccard_join.keep_one(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with every secret masked, and their lengths brought up to date; null texts stay null, without a length."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice. Those without a source are a source of their own."""
    used, columns = _set_aside(docs, "doc_id", "source", "text")
    mixed = mixing.mix(used, mixing.word_count(F.col("text")))
    return mixed.where(F.col("copies") > 0).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, in place of its text; null texts have none."""
    return bpe.encode(docs, word_vocabulary()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir))
    return docs
