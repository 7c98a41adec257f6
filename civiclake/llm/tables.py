"""Readers for the corpus tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.sources import files

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Documents are large, so repartitioning pays off at a much lower row count than for other tables.
REPARTITION_DOCUMENTS = 2_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single file with too few row groups to scan in parallel."""
    path = f"{data_dir}/documents.parquet"
    docs = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    n_row_groups, row_count = files.parquet_row_groups(spark, path) or (0, 0)
    should_repartition = (
        row_count > n_row_groups * REPARTITION_DOCUMENTS
        and n_row_groups * 4 <= parallelism
    )
    return docs.repartition(parallelism) if should_repartition else docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the annotated `quality` labels (0 or 1), available for a subset of `doc_id` values."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, with columns `vec_id`, `embedding` and `label`."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
