"""From raw documents to packed training sequences: each stage works on what the one before kept."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.llm import contamination, duplicates, languages, packing, quality
from plantwatch.llm.files import hand_over_in_small_batches, materialize
from plantwatch.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without letters, and those that fit two languages alike."""
    hand_over_in_small_batches(spark)
    model = languages.fit_languages(docs)
    told = docs.withColumn("_language", languages.predict_language(model, F.col("text")))
    return told.where((F.col("_language.lang_pred") != languages.UNKNOWN) & ~F.col("_language.ambiguous")).select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the importance sample takes."""
    hand_over_in_small_batches(spark)
    return quality.keep_sample(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return duplicates.drop_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages in a twentieth or more of their words."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    hand_over_in_small_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("quality resampling", keep_good_text),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result but the last is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
