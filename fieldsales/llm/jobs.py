"""Ready-made jobs: each applies one operator, with production parameters, to a whole corpus table.

Every job takes a session and the folder that holds the corpus tables, one
Parquet table each: ``documents`` (doc_id, text, lang, source), ``benchmark``
(item_id, text), ``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id,
embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsales.llm import (alignment, collocations, contamination, embeddings, mixing, quality, records, sentencepieces, sharding, simhash,
                            substrings, tokencount, toxicity)
from fieldsales.llm.storage import small_batches, store
from fieldsales.session import materialize, new_work_dir

# Weights dealt to the sources in name order, again and again.
SOURCE_WEIGHTS = (5, 2, 1)


# Texts with more tokens than this do not fit the model's context.
CONTEXT_TOKENS = 2048


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark text, and a digest of the benchmark items they come from."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_text(docs, corpus_table(spark, data_dir, "benchmark"))
    leak = F.col("leak")
    return found.select(
        "doc_id", leak["n_words"].alias("n_words"), leak["n_hit"].alias("n_hit"),
        F.size(leak["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(leak["items"], ","), 256).alias("items_sha256"), (leak["n_hit"] > 0).alias("contaminated"))


def source_weights(docs: DataFrame) -> DataFrame:
    """Deal ``SOURCE_WEIGHTS`` to the distinct sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(w) for w in SOURCE_WEIGHTS])
    return docs.select("source").distinct().select("source", weights[place % len(SOURCE_WEIGHTS)].alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of each document, repeats counted."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mix = F.col("mix")
    return mixing.mix_sources(docs, source_weights(docs)).select(
        "doc_id", mix["size"].alias("size"), mix["source_size"].alias("source_size"), mix["target"].alias("target"),
        (mix["size"] * mix["epochs"]).alias("taken"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and the smallest id among the near copies it is linked with."""
    groups = simhash.near_copy_groups(corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and position of each document, in eight shards of near equal bytes; equal texts share a shard."""
    docs = corpus_table(spark, data_dir, "documents")
    placed = sharding.assign_shards(docs.select("doc_id", "text"))
    rows = materialize(placed.select("doc_id", sharding.text_size(F.col("text")).alias("size"),
                                     F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                                     F.lit("bytes").alias("law"), "shard"), "shards")
    return sharding.number_slots(rows).withColumn("grown_shard", F.lit(None).cast("int"))


def held_out() -> Column:
    """The third of all documents, by the checksum of the id, whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, from a classifier trained on the labels of two thirds of the ids."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, corpus_table(spark, data_dir, "labels").where(~held_out()))
    return (toxicity.score(docs, model, into="score")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return (docs.select("doc_id", (sharding.text_size(F.col("text")) - 1).alias("n_bytes"),
                        tokencount.token_count(spark, F.col("text"), tokenizer_file()).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read them back, and list where each document's ids start."""
    folder = new_work_dir(spark, "token-records")
    records.write_records(corpus_table(spark, data_dir, "documents"), f"{folder}/data", tokenizer_file(), end_id=2)
    return (records.index_records(spark, f"{folder}/data", folder)
            .select("doc_id", "start", "n_tokens", "ids_crc32"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and choice of one representative for all embeddings."""
    return embeddings.link_near_vectors(corpus_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses because an earlier document has the passage, and a digest of what is left."""
    left = F.col("unrepeated")
    return (substrings.remove_repeats(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
            .select("doc_id", left["n_words"].alias("n_words"), left["n_removed"].alias("n_removed"),
                    F.sha2(left["text"], 256).alias("kept_sha256")))


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, from two classifiers co-trained on the labels of two thirds of the ids."""
    docs = corpus_table(spark, data_dir, "documents")
    model = quality.train(docs, corpus_table(spark, data_dir, "labels").where(~held_out()))
    return (quality.score(docs, model, into="score")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and the text they decode to, as digests."""
    model_file = tokenizer_file("piece_bpe_32k.model")
    encoded = corpus_table(spark, data_dir, "documents").select("doc_id", sentencepieces.encode(spark, F.col("text"), model_file).alias("ids"))
    decoded = encoded.withColumn("decoded", sentencepieces.decode(spark, F.col("ids"), model_file))
    with small_batches(spark):
        return store(decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")), "piece-digests")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common the id pairs are that this links."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    rated = alignment.rate_alignment(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    figures = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return rated.select("doc_id", *[F.col("alignment")[name].alias(name) for name in figures])


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.collocations(corpus_table(spark, data_dir, "documents").select("lang", "text"))
