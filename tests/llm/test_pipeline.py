import hashlib
import random

from pyspark.sql import functions as F

import corpus_pipeline
from surveyspark.llm.mixing import mixing_plan


def test_stages_keep_clean_documents_and_encode_the_mix(spark, sf001, documents, texts):
    docs, seen = documents, []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.save_table(stage(spark, docs, sf001), "stage")
        assert docs.columns == documents.columns
        seen.append(docs.count())
    lettered = {k for k, t in texts.items() if any(c.isalpha() for c in t)}
    assert seen[0] == len(lettered)
    assert seen[1] == len({texts[k] for k in lettered})
    assert 0.9 * seen[1] < seen[2] < seen[1]
    expected = {r["doc_id"]: r["copies"] for r in mixing_plan(docs).collect() if r["copies"]}
    found = {}
    for row in corpus_pipeline.run(spark, sf001).collect():
        found[row["doc_id"]] = found.get(row["doc_id"], 0) + 1
        assert row["text_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
        assert len(row["tokens"]) == 4 * row["n_tokens"] > 0
    assert found == expected


def test_stages_take_odd_and_empty_tables(spark, sf001, odd_texts):
    for docs in (odd_texts, odd_texts.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.save_table(stage(spark, docs, sf001), "stage")
        assert "tokens" in docs.columns
        docs.count()


def test_columns_with_the_names_of_added_ones_pass_through(spark, sf001, documents):
    """The extra columns are made up; each bears a name that some stage uses itself."""
    names = ["score", "known", "lang_pred", "size", "source_size", "copies", "target", "kept", "row", "_text"]
    docs = documents.limit(150).select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.save_table(stage(spark, docs, sf001), "stage")
        assert docs.columns == documents.columns + names
    rows = docs.collect()
    assert rows and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names)


def test_few_labelled_texts_of_a_language_with_many_letters(spark, sf001, documents):
    """Made-up random words of 3,000 ideographs, of which one text is labelled."""
    draw = random.Random(3)
    texts = ["".join(chr(0x4E00 + draw.randrange(3000)) for _ in range(300)) for _ in range(60)]
    rows = [(10_000_000 + i, text, None if i else "zh") for i, text in enumerate(texts)]
    docs = documents.select("doc_id", "text", "lang").unionAll(spark.createDataFrame(rows, "a bigint, b string, c string"))
    kept = {r["doc_id"] for r in corpus_pipeline.drop_unknown_languages(spark, docs, sf001).collect()}
    assert {r[0] for r in rows} <= kept


def test_languages_with_many_letters_stay(spark, sf001, documents):
    """The texts are made up: random words of 3,000 ideographs and of 2,000 syllables, beside real letters."""
    draw = random.Random(5)
    made = []
    for lang, first, letters in (("zh", 0x4E00, 3000), ("ko", 0xAC00, 2000)):
        words = ["".join(chr(first + draw.randrange(letters)) for _ in range(3)) for _ in range(5000)]
        made += [(lang, "".join(draw.choices(words, k=150))) for _ in range(200)]
    rows = [(10_000_000 + i, text, lang if i % 10 else None) for i, (lang, text) in enumerate(made)]
    docs = documents.select("doc_id", "text", "lang").unionAll(spark.createDataFrame(rows, "a bigint, b string, c string"))
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.drop_unknown_languages(spark, docs, sf001).collect()}
    assert [kept.get(10_000_000 + i) for i in range(len(made))] == [lang for lang, _ in made]


def test_texts_stay_when_no_language_is_labelled(spark, sf001, documents, odd_texts):
    columns = ["doc_id", "text"]
    docs = documents.select(columns).unionAll(odd_texts.selectExpr("-doc_id", "text")).withColumn("lang", F.lit(None).cast("string"))
    kept = {r["doc_id"] for r in corpus_pipeline.drop_unknown_languages(spark, docs, sf001).collect()}
    assert kept == {r["doc_id"] for r in docs.collect() if any(c.isalpha() for c in r["text"] or "")}
