"""Dictionary-encode repeated labels as small integers to reduce shuffle size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.sources.tables import local_table

# Maximum total size of one column's distinct labels, including the fixed overhead per entry.
MAX_VOCABULARY_BYTES = 2**20
_ENTRY_BYTES = 32


class LabelEncoder:
    """Order-preserving dictionary encoder for string columns, with nulls sorted first.

    The columns are scanned once to build the vocabulary. A column whose labels exceed
    `MAX_VOCABULARY_BYTES` is left unencoded, so the collected and broadcast data stays small
    regardless of the row count.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        vocabulary = _low_cardinality_vocabularies(rows, columns).collect()
        # Use the hash as the join key, as a string-keyed table takes a whole page of task memory.
        hashes = {row.label: row.hash for row in vocabulary}
        has_collision = len(set(hashes.values())) < len(hashes)
        self.columns = (
            []
            if has_collision
            else sorted({columns[row.position] for row in vocabulary})
        )

        labels = sorted(hashes, key=lambda label: (label is not None, label))
        codes = [(hashes[label], code) for code, label in enumerate(labels)]
        self._codes = local_table(rows.sparkSession, codes, "_hash bigint, _code int")
        self._labels = local_table(
            rows.sparkSession, [[labels]], "labels array<binary>"
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace labels with codes in the rows used to build the vocabulary, or in any subset."""
        for name in self.columns:
            joined = rows.join(
                F.broadcast(self._codes), F.xxhash64(name) == F.col("_hash"), "left"
            )
            rows = joined.withColumn(name, F.col("_code")).select(rows.columns)
        return rows

    def decode(self, rows: DataFrame) -> DataFrame:
        """Restore the labels. An unseen label fails the job instead of being silently lost."""
        labels = self._labels.select(F.col("labels").cast("array<string>")).scalar()
        unseen_label_error = F.raise_error(
            "the rows hold a label that they lacked when labels were listed"
        )
        return rows.withColumns(
            {
                name: F.get(labels, F.coalesce(name, unseen_label_error))
                for name in self.columns
            }
        )


def _low_cardinality_vocabularies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the labels of low-cardinality columns as bytes, to match Spark's string ordering."""
    labels = rows.select(
        F.posexplode(F.array(*columns)).alias("position", "label")
    ).distinct()
    size = F.sum(F.octet_length("label") + _ENTRY_BYTES).alias("size")
    eligible_columns = (
        labels.groupBy("position")
        .agg(size)
        .filter(F.col("size") <= MAX_VOCABULARY_BYTES)
    )
    eligible_labels = labels.join(F.broadcast(eligible_columns), "position")
    return eligible_labels.select(
        "position", F.col("label").cast("binary"), F.xxhash64("label").alias("hash")
    )
