"""From raw documents to a training mix: reject toxic and unidentifiable texts, copies and benchmark leaks, then mix.

Each stage takes (spark, docs, tables_dir), works on all documents that the one before kept, and
is written before the next begins, so a lost executor or a restart never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import queries
from pitchline.llm.language import identify_language
from pitchline.llm.mixing import mix_sources
from pitchline.llm.near_text import near_duplicate_documents
from pitchline.llm.templates import benchmark_leaks
from pitchline.llm.toxicity import toxicity_score
from pitchline.operators.dimensions import small_side
from pitchline.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.7."""
    lexicon = queries.toxicity_lexicon(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(toxicity_score(F.col("text"), lexicon) < 0.7)


def drop_unidentified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus names, told with a probability of half or more."""
    found = identify_language(F.col("text"), queries.language_model(docs))
    return docs.where(found["score"] >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates on five-word shingles, the one with the smallest id.

    Rows that share their id are one document, of which one row stays. Rows without an id all stay.
    """
    groups = near_duplicate_documents(docs).select("doc_id", "kept").where("doc_id is not null").groupBy("doc_id", "kept").count().checkpoint()
    copies = small_side(groups.where("not kept or count > 1").select("doc_id"))
    repeated = small_side(groups.where("kept and count > 1").select("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").union(
        docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    ).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, be it with other names or numbers."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).select("text_sha256").distinct().checkpoint()
    return docs.join(small_side(leaks), F.sha2(docs["text"], 256) == leaks["text_sha256"], "left_anti")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, each with the words that are taken from it, repeats counted."""
    carried = tuple(c for c in ("text", "lang", "n_chars") if c in docs.columns)
    return mix_sources(docs, queries.cycled_weights(docs), share=1.5, max_epochs=2, carry=carried).where("taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written below the checkpoint folder and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
