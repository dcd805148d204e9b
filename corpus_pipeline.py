"""A training corpus from raw documents: languages, duplicates, mixture and tokens, stage by stage.

Every stage takes documents with the columns doc_id, text, lang and source, and passes any others on
unchanged, whatever their names. Null and empty texts hold no letter, so the first stage drops
them. Rows that repeat a doc_id are judged alike; an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.byte_pairs import decode, encode, read_ranks
from surveyspark.llm.exact_duplicates import exact_duplicates
from surveyspark.llm.language import UNDETERMINED, identify_languages, language_samples
from surveyspark.llm.mixing import mix_sources
from surveyspark.llm.near_duplicates import near_duplicates
from surveyspark.session import save_table

LEAST_KNOWN = 0.5


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a letter, or with mostly letters of scripts that no language of the corpus has.

    A missing language label is filled with the one found. Without any labelled text to learn from,
    every text with a letter stays.
    """
    samples = language_samples(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    own = docs.toDF(*(f"own {c}" for c in docs.columns))  # apart from the columns that are added
    carry = [c for c in own.columns if c != "own doc_id"]
    found = identify_languages(own, samples, id_col="own doc_id", text_col="own text", carry=carry)
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("known") >= LEAST_KNOWN))
    kept = kept.withColumn("own lang", F.coalesce("own lang", "lang_pred"))
    return kept.select(*(F.col(f"own {c}").alias(c) for c in docs.columns))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts: the one with the largest id."""
    return _without_dropped(docs, exact_duplicates(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, with the smallest id, of each group that shingles of five words link at 80% or more."""
    return _without_dropped(docs, near_duplicates(docs))


def _without_dropped(docs: DataFrame, judged: DataFrame) -> DataFrame:
    dropped = save_table(judged.where(~F.col("kept")).select("doc_id"), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin documents so that their sources come near their target weights."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the digest of the text that they decode to.

    The ids are written before they are decoded, so that a task runs one Python process at a time.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = decode(save_table(encode(docs, ranks), "token-ids"), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        "tokens",
        F.sha2("decoded", 256).alias("text_sha256"),
    )


STAGES = [
    ("languages", drop_unknown_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to the written result of the one before."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
