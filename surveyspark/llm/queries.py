"""The corpus operators applied to whole tables, with results as counts, labels and digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.byte_pairs import decode, encode, read_ranks
from surveyspark.llm.conversations import repair_conversations
from surveyspark.llm.embedding_duplicates import embedding_duplicates
from surveyspark.llm.exact_duplicates import exact_duplicates
from surveyspark.llm.language import identify_languages, language_samples
from surveyspark.llm.licenses import find_licenses
from surveyspark.llm.line_duplicates import drop_repeated_lines
from surveyspark.llm.mixing import mixing_plan
from surveyspark.llm.near_duplicates import near_duplicates
from surveyspark.llm.personal_data import BASE_KINDS, KINDS, find_personal_data
from surveyspark.llm.secrets import DETECTORS, LIVE, find_secrets
from surveyspark.llm.spelling import spelling_variants, word_counts
from surveyspark.llm.web_archives import read_archives, write_archives


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each: sources weigh 3, 1, 2 in turn and share 150%."""
    plan = mixing_plan(_table(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of the embeddings with a cosine of at least 0.98 inside a label."""
    return embedding_duplicates(_table(spark, tables_dir, "embeddings"), cosine=0.98)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the documents whose three-word shingles agree to at least 85%."""
    return near_duplicates(_table(spark, tables_dir, "documents"), words=3, percent=85)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of the identical texts stays."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def _listed(spans: Column, kinds: list[str]) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and the places of credentials in every document."""
    kinds = [d[0] for d in DETECTORS] + [LIVE]
    short = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    found = find_secrets(_table(spark, tables_dir, "documents"))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint")
    every = F.array_sort(F.concat(F.transform("spans", short), F.transform("live", short)))
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{name}") for k, name in enumerate(kinds[:-1])],
        F.sha2(_listed(F.col("spans"), kinds), 256).alias("base_sha256"),
        _listed(every, kinds).alias("spans"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    samples = language_samples(docs.where(~held_out))
    found = identify_languages(docs, samples)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "known")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document with the multilingual ranks, decodes the ids, and gives digests of both."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    decoded = decode(encode(_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page, reads the archives back and tells responses from revisits."""
    records = read_archives(write_archives(_table(spark, tables_dir, "pages")))
    page = lambda record: F.substring_index(record, ":", -1).cast("bigint")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, places of license mentions and license labels of every document."""
    found = find_licenses(_table(spark, tables_dir, "documents"))
    word = F.transform("mentions", lambda m: m["word"])
    named = F.array_sort(F.array_distinct(F.transform("mentions", lambda m: m["label"])))
    return found.select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min(word).alias("first_word"),
        F.array_max(word).alias("last_word"),
        F.array_join(named, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and the places of personal data in every document."""
    found = find_personal_data(_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < BASE_KINDS)
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{KINDS[k]}") for k in range(BASE_KINDS)],
        F.sha2(_listed(base, list(KINDS)), 256).alias("base_sha256"),
        _listed(F.col("spans"), list(KINDS)).alias("spans"),
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many of them at least ten documents share, and a digest of the rest."""
    found = drop_repeated_lines(_table(spark, tables_dir, "documents"), least_docs=10)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def word_forms(docs: DataFrame) -> DataFrame:
    """Every word of the documents with the usual form that it is probably a misspelling of."""
    return spelling_variants(word_counts(docs, least_chars=7, least_count=2), least_ratio=10)


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns of all `conversations` (conv_id), also those without turns."""
    plans, repaired = repair_conversations(turns)
    line = F.struct("position", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = F.transform(F.array_sort(F.collect_list(line)), lambda t: t["line"])
    digests = repaired.groupBy("id").agg(F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
    found = plans.drop("repaired").join(digests, "id", "left").withColumnRenamed("id", "conv_id")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
