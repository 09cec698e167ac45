"""The corpus jobs as queries over a folder of Parquet tables: each takes (spark, tables_dir) and returns a DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from plantwatch.llm import archives, contamination, duplicates, filter_audit, language_model, languages, licenses, packing, quality, token_files, vectors, windows
from plantwatch.llm.files import materialize
from plantwatch.session import new_work_dir
from plantwatch.tables import read_table


def id_remainder(doc_id: str, divisor: int) -> Column:
    """A fixed fold of a document: the CRC-32 of its id, written as text, modulo ``divisor``."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % divisor


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each one's place, length and checksum."""
    files = token_files.write_documents(read_table(spark, tables_dir, "documents"), new_work_dir(spark, "token-files"))
    found = token_files.read_documents(materialize(files, "token-file-list"))
    return found.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens and give each piece's place and checksum."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "piece", "start", F.expr("octet_length(ids) div 4").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens without padding and give each piece's place and checksum."""
    pieces = windows.pack_windows(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", id_remainder("doc_id", 4) == 2)
    model = languages.fit_languages(documents.where("not held_out"))
    return documents.select("doc_id", "held_out", languages.predict_language(model, F.col("text")).alias("p")).select(
        "doc_id", "held_out", "p.*")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by their likeness to text that reviewers called good, and say which the sample takes."""
    return quality.draw_sample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))[1]


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much of each document repeats benchmark passages, and name the items it repeats."""
    found = contamination.find_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives in which equal pages are stored once, and read the archives back."""
    pages = archives.mark_revisits(read_table(spark, tables_dir, "pages"))
    files = materialize(archives.write_archives(pages, new_work_dir(spark, "archives")), "archive-list")
    page_id = lambda name: F.expr(f"try_cast(substring_index({name}, ':', -1) as long)")
    return archives.read_archives(files).where("damage is null").select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_id("refers_to").alias("refers_to"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find license phrases, and passages that hold most of a known license notice, in all documents."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show what five text filters remove, repeat and lose in every order, for each language."""
    return filter_audit.audit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the near-duplicate class of every document; a document without words is a class of its own."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id")
    found = duplicates.classes(read_table(spark, tables_dir, "documents"))
    return documents.join(found, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all embeddings that point nearly the same way, and mark one to keep of each connected group."""
    found = vectors.linked_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every document's log10 probability by word counts and by a self-attention model, learned from six sevenths of them."""
    documents = read_table(spark, tables_dir, "documents")
    return language_model.score_texts(documents.withColumn("held_out", id_remainder("doc_id", 7) == 2))
