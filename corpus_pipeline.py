"""From raw documents to training tokens, in stages that each decide what the next one sees.

Each stage is a function of ``(spark, docs, sf_dir)``; ``docs`` has the columns of the table
``documents``, and so has the result of all stages but the last. ``run`` writes the result of
each stage as Parquet below the session's shared work folder and reads it again, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalstream.llm import byte_bpe, decontamination, language_id, near_dedup, personal_data
from metalstream.session import run_folder
from metalstream.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear from their text."""
    found = language_id.identify(docs, language_id.learn_dictionaries(docs))
    return found.where(~F.col("rejected")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id. Different texts
    with the same id are different documents; a row that is repeated stays once."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_dedup.near_duplicates(keyed, id_col="_row").select("_row", "component_id").distinct()
    rows = keyed.groupBy("_row").agg(F.min("doc_id").alias("id"), F.count("*").alias("rows"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "_row", "rows")).alias("first")
    kept = groups.join(rows, "_row").groupBy("component_id").agg(first).select("first._row", "first.rows").checkpoint()
    single = keyed.join(kept.where("rows = 1"), "_row", "left_semi")
    repeated = keyed.join(kept.where("rows > 1"), "_row", "left_semi").dropDuplicates(["_row", "doc_id", "text"])
    return single.unionByName(repeated).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))  # rows may lack an id
    leaks = decontamination.benchmark_overlaps(keyed, read_table(spark, sf_dir, "benchmark"), id_col="_row")
    return keyed.join(leaks.select("_row").distinct(), "_row", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = personal_data.mask(personal_data.find(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids and the characters of each token."""
    return byte_bpe.encode(docs, byte_bpe.read_vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
