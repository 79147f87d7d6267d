"""The operators of this package applied to the stored corpus tables, each as (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.llm.chats import chat_digests, format_chats, table_turns
from pitchline.llm.language import LanguageModel, identify_language, learn_languages, read_pieces
from pitchline.llm.lm_score import cross_entropy_difference
from pitchline.llm.merkle import folded_root, merkle_manifest, proof_digest, row_digest
from pitchline.llm.mixing import mix_sources
from pitchline.llm.near_text import near_duplicate_documents
from pitchline.llm.near_vectors import similar_vectors
from pitchline.llm.page_text import learn_main_text, main_text
from pitchline.llm.sampling import per_class_sample
from pitchline.llm.sharding import balanced_shards
from pitchline.llm.templates import benchmark_leaks
from pitchline.llm.toxicity import Lexicon, learn_lexicon, toxicity_score
from pitchline.llm.urls import judge_urls, learn_urls, url_host
from pitchline.operators.dimensions import small_side


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates on four-word shingles."""
    return near_duplicate_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=4)


def _in_fold(divisor: int, remainder: int) -> Column:
    """Whether a document belongs to the fold that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == remainder, F.lit(False))


def toxicity_lexicon(documents: DataFrame, labels: DataFrame, limit: int = 6000) -> Lexicon:
    """A lexicon learned from the texts of about ``limit`` labels of each kind at most."""
    chosen = per_class_sample(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "toxic", F.col("doc_id"), limit)
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return learn_lexicon(documents.select("doc_id", "text").join(small_side(chosen), "doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score; a third of the documents is held out from learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~_in_fold(3, 1))
    score = toxicity_score(F.col("text"), toxicity_lexicon(documents, labels))
    return documents.select("doc_id", _in_fold(3, 1).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )


def language_model(documents: DataFrame, limit: int = 400) -> LanguageModel:
    """Piece probabilities learned from about ``limit`` documents of each language at most."""
    known = documents.where("lang is not null").select("doc_id", "text", "lang")
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return learn_languages(per_class_sample(known, "lang", F.col("doc_id"), limit), pieces)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is held out from learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify_language(F.col("text"), language_model(documents.where(~_in_fold(4, 2))))
    return documents.select("doc_id", _in_fold(4, 2).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score")
    )


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, be it with other names or numbers."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    leaks = benchmark_leaks(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).checkpoint()
    return documents.select("doc_id", F.sha2("text", 256).alias("text_sha256")).join(small_side(leaks), "text_sha256").drop("text_sha256")


def cycled_weights(documents: DataFrame) -> DataFrame:
    """Sources in code point order, null last, with the weights 3, 1, 2 in turn."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, (3, 1, 2))), turn % 3 + 1)
    return documents.select("source").distinct().select("source", weight.alias("weight"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document when sources weigh 3, 1, 2 in turn and repeat twice at most."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_sources(documents, cycled_weights(documents), share=1.5, max_epochs=2).drop("source")


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation's training text, read back from it."""
    turns = table_turns(conversations, ["turn", "role", "text"])
    return chat_digests(format_chats(conversations, "conv_id", turns, "turn"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its links at a cosine of 0.98 or more and its group."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), least=0.98)


#: Path rules that decide before the model does.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Parts of host names that label a URL as unwanted.
UNWANTED = "ads? adult bets? betting casino doubleclick jackpot loans pharmacy pills poker porn replica spam tracker viagra xxx"


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's verdict by its URL alone.

    Host names with plainly unwanted parts label about 5,000 URLs of either kind at most, from
    which the model learns how unwanted URLs look.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    blocked = F.regexp_like(url_host(F.col("url")), F.lit(rf"(^|[.-])({'|'.join(UNWANTED.split())})([.-]|$)")).cast("int")
    labelled = per_class_sample(pages.where("url is not null").select("url", blocked.alias("blocked")), "blocked", F.col("url"), 5000)
    return judge_urls(pages, URL_RULES, learn_urls(labelled))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    text = main_text(F.col("html"), learn_main_text(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def document_target_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's cross-entropy difference between well-written documents and the whole corpus."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1").select("doc_id").distinct()
    marked = documents.join(small_side(good.withColumn("target", F.lit(True))), "doc_id", "left")
    marked = marked.withColumn("target", F.coalesce("target", F.lit(False)))
    return cross_entropy_difference(marked).select("doc_id", "found.*")


def verified_documents(documents: DataFrame) -> DataFrame:
    """Every document's place under the root digest of all, and whether what was received still leads there.

    ``received_n_chars`` is the character count as received; the other columns are as recorded.
    """
    leaf = lambda n_chars: row_digest("doc_id", "source", "lang", n_chars, "text")
    received = F.when(~F.col("received_n_chars").eqNullSafe(F.col("n_chars")), leaf("received_n_chars"))
    rows = documents.select("doc_id", "lang", leaf("n_chars").alias("leaf"), received.alias("received"))
    folded = folded_root(F.coalesce("received", "leaf"), F.col("proof"))
    return merkle_manifest(rows, "lang", ["doc_id"]).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of equal row counts that keep equal texts together."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.sha2("text", 256).alias("text_sha256")
    )
    return balanced_shards(documents, ["text_sha256"], shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
