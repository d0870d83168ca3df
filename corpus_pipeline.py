"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Every stage takes (spark, docs, tables_dir).  All but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm import exact_dedup, language, mixing, pieces, simhash
from switchboard.llm.queries import MIXTURE_SHARE, MOST_COPIES, PIECE_MODEL, SOURCE_WEIGHTS, tokenizer_file
from switchboard.llm.storage import materialize
from switchboard.session import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null and empty texts and those without a letter.

    If no document names its language, none can be learned, and the same documents are dropped.
    """
    profiles = language.learn_profiles(docs, "text", "lang", "doc_id")
    if not profiles.languages:
        return docs.where(language.has_letter(F.col("text")))
    judged = docs.select(F.struct("*").alias("doc"), language.predicted_language(profiles, F.col("text")).alias("found"))
    return judged.where(F.col("found.lang") != language.UNKNOWN).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, most_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS, total_share=MIXTURE_SHARE, most=MOST_COPIES)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document of the mixture."""
    return pieces.encode_texts(docs, tokenizer_file(PIECE_MODEL)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each reading what the one before it wrote."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, tables_dir)
