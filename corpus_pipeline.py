"""From raw documents to packed training windows.

Toxic documents go first, then those in no known language, exact copies and
near copies; what is left is packed, each language into windows of its own. Every stage works on all rows that the one
before kept and writes its result, so a failed run can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenline.llm.exact import drop_exact_duplicates
from ovenline.llm.language import language
from ovenline.llm.queries import language_model, packed_pieces, toxicity_model
from ovenline.llm.simhash import drop_near_duplicates
from ovenline.llm.toxicity import toxicity
from ovenline.session import work_dir
from ovenline.sources.tables import table_path

TOXIC_FROM = 0.5


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below ``TOXIC_FROM``, learned from the labels in ``sf_dir``."""
    return docs.where(toxicity(toxicity_model(spark, sf_dir))("text") < TOXIC_FROM)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents, however short, with letters in the script of one of the languages in ``sf_dir``.

    ``text_lang`` names the language that each text is in.
    """
    # Out of a generator, so that the filter does not find every language a second time.
    found = docs.withColumn("found", F.explode(F.array(language(language_model(spark, sf_dir))("text"))))
    return found.where("found.known_script").select(*docs.columns, F.col("found.lang").alias("text_lang"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of similar texts."""
    return drop_near_duplicates(docs, shingle_words=4, most_bits=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents in windows of 4096 that hold one language each, one row per piece."""
    return packed_pieces(docs, group_column="text_lang")


STAGES = [
    ("toxicity", keep_civil),
    ("language", keep_known_languages),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, writing each result to shared storage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
