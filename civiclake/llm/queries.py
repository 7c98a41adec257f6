"""Queries that run the corpus operators on full tables, reducing large outputs to checksums."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.language import fit_language_model, identify_languages
from civiclake.llm.minhash import near_duplicate_groups
from civiclake.llm.mixing import lexical_topic, mix_documents, word_count
from civiclake.llm.neighbours import NeighbourIndex
from civiclake.llm.packing import pack_along_curve
from civiclake.llm.pii import find_personal_data, fit_pii_model
from civiclake.llm.pii_spans import BASE_KINDS
from civiclake.llm.pivots import near_duplicate_vectors
from civiclake.llm.quality import fit_quality_model, score_quality
from civiclake.llm.recipe import MIX_FRACTION, mix_margins, packing_vocabulary
from civiclake.llm.substrings import remove_repeated_passages
from civiclake.llm.tables import read_documents, read_embeddings, read_labels
from civiclake.llm.token_store import write_token_store
from civiclake.llm.tokens import Vocabulary
from civiclake.sources.scratch import materialize, scratch_path


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the base spans."""
    docs = read_documents(spark, data_dir)
    detections = find_personal_data(docs, fit_pii_model(docs))
    base_spans = F.filter("spans", lambda span: span.is_base)

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return detections.select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def hilbert_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each segment with a token id checksum."""
    segments = pack_along_curve(read_documents(spark, data_dir), packing_vocabulary())
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def perfect_hash_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read each one back through the index."""
    vocabulary = Vocabulary.from_file("word_bpe_49k.json", end_id=1)
    docs = read_documents(spark, data_dir)
    store = write_token_store(docs, scratch_path(spark, "tokens"), vocabulary)
    stored_docs = store.lookup(store.keys(spark))
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a text digest."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding one of five folds out of training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, folds=5)
    model = fit_quality_model(docs, read_labels(spark, data_dir).filter(~held_out))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out, "score", predicted)


def pivot_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component within its label, at cosine threshold 0.93."""
    return near_duplicate_vectors(read_embeddings(spark, data_dir))


def learned_partition_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, with measured recall."""
    embeddings = read_embeddings(spark, data_dir)
    index = NeighbourIndex.build(embeddings)
    queries = embeddings.filter("vec_id % 20 = 0")
    calibration = index.calibrate(queries, k=20)
    neighbours = index.search(queries, k=20, parts=calibration.parts)
    return neighbours.withColumn("measured_recall", F.lit(calibration.recall))


def recurrent_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of four folds out of training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance sources, languages and topics, returning each document's selection and targets."""
    derived_columns = [
        lexical_topic().alias("topic"),
        word_count().cast("bigint").alias("n_tokens"),
    ]
    docs = read_documents(spark, data_dir).select(
        "doc_id", "source", "lang", *derived_columns
    )
    mixture = mix_documents(
        materialize(docs), mix_margins("topic"), "n_tokens", MIX_FRACTION
    )
    margins = enumerate(("source", "lang", "topic"))
    target_columns = {
        f"{name}_target": F.col("target_shares")[i] for i, name in margins
    }
    return mixture.withColumns(target_columns).drop("target_shares")


def _in_fold(fold: int, folds: int) -> Column:
    assigned_fold = F.crc32(F.col("doc_id").cast("string")) % folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")
