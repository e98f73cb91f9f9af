"""Jobs that apply the operators to the ``documents``, ``pages`` and ``embeddings`` tables of a folder.

Each takes ``(spark, data_dir)``, reads the tables whole and returns a row for
every document, page, packed piece or vector. Tokenizer files come from the folder in
``TOKENIZER_DIR`` unless a path is given.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenline.llm.archives import read_archives, write_archives
from ovenline.llm.compression import CompressionRule, judge_quality, train_quality
from ovenline.llm.exact import exact_duplicates
from ovenline.llm.extraction import main_text
from ovenline.llm.language import LanguageModel, language, train_languages
from ovenline.llm.packing import pack_documents, word_ids
from ovenline.llm.pieces import encode_checked
from ovenline.llm.simhash import near_duplicates
from ovenline.llm.texts import documents, tokenizer_file
from ovenline.llm.token_counts import text_bytes, token_count
from ovenline.llm.toxicity import ToxicityModel, toxicity, train_toxicity
from ovenline.llm.vector_duplicates import near_duplicate_vectors
from ovenline.llm.whitening import whiten_vectors
from ovenline.session import work_dir
from ovenline.sources.tables import read_table


def fold(id_column: str, folds: int) -> Column:
    """A fixed fold of every document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Languages learned from the labelled documents outside fold 1 of 3."""
    return train_languages(documents(spark, data_dir).where(fold("doc_id", 3) != 1))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; ``held_out`` marks those the model has not seen."""
    found = language(language_model(spark, data_dir))("text")
    rows = documents(spark, data_dir).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), found.alias("l"))
    return rows.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.known_script")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of similar documents for every document."""
    return near_duplicates(documents(spark, data_dir), shingle_words=4, most_bits=4)


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return exact_duplicates(documents(spark, data_dir))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", main_text()("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages and report on each record as read back from the archives."""
    pages = read_table(spark, data_dir, "pages")
    id_type = pages.schema["page_id"].dataType
    records = pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    found = read_archives(write_archives(records, work_dir(spark, "archives")))
    return found.where("is_last").select(
        F.col("record_id").cast(id_type).alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
    )


def quality_rule(spark: SparkSession, data_dir: str) -> CompressionRule:
    """Compression bands learned from the labelled documents outside fold 2 of 5."""
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 2)
    return train_quality(documents(spark, data_dir), labels)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics, compression ratios and quality verdict of every document."""
    return judge_quality(documents(spark, data_dir), rule=quality_rule(spark, data_dir))


def encode_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document (count and checksum) and whether they decode to the same text."""
    model = Path(model_file or tokenizer_file("piece_bpe_32k.model")).read_bytes()
    encoded = documents(spark, data_dir).select("doc_id", encode_checked(model)("text").alias("e"))
    return encoded.select(
        "doc_id",
        (F.octet_length("e.ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("e.ids").alias("ids_crc32"),
        "e.decodes_back",
    )


def count_tokens(
    spark: SparkSession, data_dir: str, limit: int = 1024, tokenizer: str | None = None
) -> DataFrame:
    """Exact token count of every document and whether it exceeds ``limit``."""
    definition = Path(tokenizer or tokenizer_file("byte_bpe_50k.json")).read_text()
    counted = documents(spark, data_dir).select(
        "doc_id", text_bytes(F.col("text")).alias("n_bytes"), token_count(definition)("text").alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Toxicity learned from the labelled documents outside fold 0 of 5."""
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    return train_toxicity(documents(spark, data_dir), labels)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; ``held_out`` marks those whose labels were not used."""
    score = toxicity(toxicity_model(spark, data_dir))("text")
    rows = documents(spark, data_dir).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_pieces(
    docs: DataFrame, window: int = 4096, end_id: int = 2, tokenizer: str | None = None, group_column: str | None = None
) -> DataFrame:
    """Pack documents into windows, of one group each if a column is given; the ids of each piece come with their checksum."""
    definition = Path(tokenizer or tokenizer_file("word_bpe_49k.json")).read_text()
    packed = pack_documents(docs, lambda texts: word_ids(definition)(texts), end_id, window, group_column=group_column)
    return packed.withColumn("ids_crc32", F.crc32("ids"))


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in the packed sequences."""
    return packed_pieces(documents(spark, data_dir)).drop("ids")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four leading components, with unit variance, and how exact they are."""
    white = whiten_vectors(read_table(spark, data_dir, "embeddings"), components=4)
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))


def find_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of similar embeddings for every embedding; the smallest id of a group is kept."""
    found = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), least_cosine=0.9)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
