"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, data_dir), reads all that the stage
before it kept and returns documents, the last one packed pieces:

1. quality: documents that the quality classifier rejects go;
2. near duplicates: one document of each group of near copies stays;
3. decontamination: documents that contain a benchmark item go;
4. personal data: e-mail and IP addresses, card and phone numbers and secrets
   are masked in place;
5. packing: what is left becomes training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm import decontamination, near_duplicates, packing, personal_data, quality
from tablewise.session import materialize, new_output_dir, read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.good_documents(docs, quality.train(docs, read_table(spark, data_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("personal data", mask),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each result written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), new_output_dir(spark, name.replace(" ", "-")))
    return docs
