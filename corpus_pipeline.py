"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it stored and returns its own; all but the last keep the columns of
the documents.  ``run`` applies them to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peergrid.llm import mixing, near_duplicates, packing, pseudonyms, toxicity
from peergrid.llm.queries import pseudonym_key
from peergrid.llm.text import read_table
from peergrid.session import scratch_path, ship_package


def remove_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that a model learned from the folder's labels does not find toxic."""
    ship_package(spark)
    model = toxicity.learn_toxicity(docs, read_table(spark, base_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    ship_package(spark)
    return near_duplicates.drop_near_duplicates(docs)


def replace_private_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    ship_package(spark)
    return pseudonyms.pseudonymize(docs, pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in reading order, as often as their source's target asks for."""
    return mixing.training_order(mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Training sequences of at most 2,048 words."""
    ship_package(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("private_data", replace_private_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages on a folder's documents; each result is stored and read back."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, "corpus", name)
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
