"""Jobs over the corpus tables, each of the form ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm import exact_dedup, infill, language, mixing, packed_ids, pieces, shards, simhash, toxicity, url_rules, vectors, warc
from switchboard.llm.word_tokens import word_encoder
from switchboard.session import table_path

SHARDS = 16
SOURCE_WEIGHTS, MIXTURE_SHARE, MOST_COPIES = [5, 2, 1], 1.5, 2
#: Host, path and verdict of the URL rules in force.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
NEAR_VECTORS = 0.98
TOXIC = 0.7
#: Files in the folder that the environment variable TOKENIZER_DIR names, and the id that ends a document.
WORD_TOKENIZER, PIECE_MODEL, END_ID = "word_bpe_49k.json", "piece_bpe_32k.model", 1


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents into 16 shards of near-equal bytes and list where each one lies."""
    docs = _read(spark, tables_dir, "documents")
    placed = shards.read_shards(docs, shards.write_shards(docs, SHARDS))
    text = F.col("doc.text")
    return placed.select("doc.doc_id", shards.text_size(text).alias("size"),
                         F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources of all documents to their target weights and list the words taken of each document."""
    drawn = mixing.draw_mixture(_read(spark, tables_dir, "documents"), SOURCE_WEIGHTS, MIXTURE_SHARE, MOST_COPIES)
    return drawn.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of the documents is held out of the training rows."""
    docs = _read(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")), F.lit(4)) == 2
    profiles = language.learn_profiles(docs.where(~held_out), "text", "lang", "doc_id")
    return (docs.select("doc_id", held_out.alias("held_out"), language.predicted_language(profiles, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which document stays for its text."""
    groups = exact_dedup.duplicate_groups(_read(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every vector, how many others of its label are nearly equal, and the group they form."""
    found = vectors.near_duplicate_vectors(_read(spark, tables_dir, "embeddings"), NEAR_VECTORS)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.expr("id <=> component_id").alias("kept"), "recall")


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by the rules in force."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(_read(spark, tables_dir, "pages"), rules, "page_id", "url")
    return judged.withColumnRenamed("id", "page_id")


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest document in its group of near duplicates."""
    groups = simhash.near_duplicate_groups(_read(spark, tables_dir, "documents"), shingle_words=3, most_bits=2)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into compressed web archives, equal payloads once, and list the records read back."""
    records = warc.read_archives(warc.write_archives(_read(spark, tables_dir, "pages")), with_payload=False)
    return records.select(F.expr("try_cast(id AS bigint)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.expr("try_cast(refers_to AS bigint)").alias("refers_to"))


def pack_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents into packed files and list what is read back for each document."""
    path = tokenizer_file(WORD_TOKENIZER)
    files = packed_ids.write_ids(_read(spark, tables_dir, "documents"), lambda: word_encoder(path).encode, END_ID)
    found = packed_ids.read_ids(files, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "long")
    return found.select(F.col("id").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.col("digest").alias("ids_crc32"))


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether decoding them gives its text back."""
    encoded = pieces.encode_texts(_read(spark, tables_dir, "documents"), tokenizer_file(PIECE_MODEL))
    return encoded.withColumnRenamed("id", "doc_id")


def fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn every document into a fill-in-the-middle example, and check that it gives its text back."""
    examples = infill.fill_in_middle(_read(spark, tables_dir, "documents"))
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return examples.select(F.col("id").alias("doc_id"), F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars",
                           digest(F.col("output")).alias("output_sha256"), digest(infill.original_text(F.col("form"), F.col("output"))).alias("restored_sha256"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the toxicity of every document; the labels of a third of the documents are held out of the training."""
    docs = _read(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")), F.lit(3)) == 1
    model = toxicity.learn_toxicity(docs, _read(spark, tables_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))
