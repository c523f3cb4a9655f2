"""From raw documents to tokenised training text, in four stages.

Each stage takes the documents that the one before kept and works on all of them.
A stage's result is written as Parquet in the shared work folder and read again, so
a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_bpe, mixing, ngram_jaccard, toxicity
from strata.llm.tables import read, saved

TOXIC_FROM = 0.3


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that score as toxic; keep all others, null texts too.

    Every kept row gets a ``row_id`` of its own, as ids may be missing or repeated.  It
    is written with the stage's result, so all later reads see the same."""
    model = toxicity.train(docs, read(spark, folder, "labels"))
    return toxicity.keep_clean(docs, model, TOXIC_FROM).withColumn("row_id", F.monotonically_increasing_id())


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group: the one with the smallest id."""
    return ngram_jaccard.keep_first(docs, ngram_jaccard.ngram_groups(docs))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take words from each source by weight, repeating or cutting documents."""
    return mixing.take_words(docs, mixing.mix_documents(docs)).drop("row_id")


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and the decoded text."""
    return byte_bpe.encode_documents(docs, byte_bpe.default_ranks(), with_ids=True).drop("decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", one_of_each_group),
    ("mixing", mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
