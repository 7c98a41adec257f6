"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last return the columns of the documents table and drop any extra columns. Every stage accepts nulls
in any column, texts of any length, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.language import fit_language_model, identify_languages
from civiclake.llm.minhash import drop_near_duplicates
from civiclake.llm.mixing import lexical_topic, mix_documents, word_count
from civiclake.llm.packing import pack_along_curve
from civiclake.llm.pii import fit_pii_model, redact_personal_data
from civiclake.llm.recipe import MIX_FRACTION, mix_margins, packing_vocabulary
from civiclake.llm.tables import DOCUMENT_COLUMNS, read_documents
from civiclake.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one known language and set `lang` to the prediction.

    Texts with no letters are dropped. The model is trained on the `lang` labels; if there are no
    usable training rows, nothing can be classified and all rows pass through unchanged.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.select(*DOCUMENT_COLUMNS)
    identified_docs = identify_languages(docs, model).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified_docs.withColumn("lang", F.col("lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest `doc_id` per near-duplicate cluster.

    Rows with a null ID are dropped. Texts with no words never match and are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped."""
    redacted = redact_personal_data(docs, fit_pii_model(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target proportions of sources, languages and topics."""
    flagged_docs = mix_documents(
        docs, mix_margins(lexical_topic()), word_count(), MIX_FRACTION
    )
    return flagged_docs.filter("kept").select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows, pack them into 1,024-token sequences, and return chunks with token IDs."""
    return pack_along_curve(docs, packing_vocabulary()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output as Parquet."""
    df = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
