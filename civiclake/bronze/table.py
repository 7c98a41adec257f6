"""Read and write the Bronze table, stored as gzipped JSON Lines in `page=<n>/` partitions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.checks import Check
from civiclake.functions.json_pages import PAGE_FILE_FORMAT
from civiclake.functions.measures import sum_or_zero
from civiclake.schemas import SOURCE_FIELDS
from civiclake.sources import files
from civiclake.sources.manifests import has_manifest, read_manifest
from civiclake.sources.tables import BRONZE_MANIFESTS, local_table

_BRONZE_SCHEMA = ", ".join([*[f"{name} string" for name in SOURCE_FIELDS], "page int"])


@dataclass(frozen=True)
class BronzeTable:
    """A directory of raw ingested records, partitioned by page."""

    spark: SparkSession
    folder: str

    def is_complete(self) -> bool:
        """Return whether the directory has a manifest, which marks a completed ingest."""
        return has_manifest(self.spark, self.folder)

    def write_pages(self, pages: DataFrame, keep_other_pages: bool) -> int:
        """Write a batch from a feed, one file per page, and return its record count.

        Each page becomes visible only once fully written, and overwrites its existing partition.
        """
        if not keep_other_pages:
            files.require_only_table_entries(self.spark, self.folder, "page=")
        observation = Observation()
        sorted_records = (
            pages.repartition("page")
            .observe(observation, F.count("*").alias("records"))
            .sortWithinPartitions("page", "position")
        )
        if dict(pages.dtypes)["record"] == "string":
            writer = sorted_records.select("page", "record").write.format("text")
        else:
            writer = sorted_records.select("page", "record.*").write.format("json")
        writer.options(
            compression="gzip",
            ignoreNullFields=False,
            partitionOverwriteMode="dynamic" if keep_other_pages else "static",
            maxRecordsPerFile=0,
        ).mode("overwrite").partitionBy("page").save(self.folder)
        return observation.get["records"]

    def read(self) -> DataFrame:
        """Read the source fields as strings, plus the `page` column. Fails on malformed JSON."""
        return self.spark.read.schema(_BRONZE_SCHEMA).json(self.folder, mode="FAILFAST")

    def read_with_positions(self) -> DataFrame:
        """Like `read`, but add each record's `file` and 1-based `position` within its page."""
        sort_key = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id()
        )
        position = F.row_number().over(Window.partitionBy("page").orderBy("_place"))
        df = self.read().withColumns(
            {"file": F.col("_metadata.file_path"), "_place": sort_key}
        )
        return df.withColumn("position", position).drop("_place")

    def as_page_files(self, run_id: int = 1) -> DataFrame:
        """Return each page as a file name and JSON array body, as used by audits and archives."""
        records = F.replace(F.btrim("value", F.lit("\n")), F.lit("\n"), F.lit(",\n"))
        return self._text(wholetext=True).select(
            F.col("page").cast("bigint").alias("file_id"),
            F.lit(run_id).cast("bigint").alias("run_id"),
            F.format_string(PAGE_FILE_FORMAT, "page").alias("file_name"),
            F.concat(F.lit("["), records, F.lit("]")).alias("body"),
        )

    def as_claim(self, run_id: int = 1) -> DataFrame:
        """Return the manifest as a single row, for validating the result of `as_page_files`."""
        manifest = read_manifest(self.spark, self.folder)
        values = [
            manifest[name] for name in ("total_pages", "total_records", "page_files")
        ]
        return local_table(self.spark, [(run_id, *values)], BRONZE_MANIFESTS.schema)

    def page_names(self) -> list[str]:
        """List the stored pages in order, by the names used in manifests, audits and archives."""
        partitions = [
            name.partition("=") for name in files.list_names(self.spark, self.folder)
        ]
        pages = sorted(
            int(number) for column, _, number in partitions if column == "page"
        )
        return [PAGE_FILE_FORMAT % page for page in pages]

    def page_sizes(self) -> DataFrame:
        """Count the valid `records` and the `damaged_lines` of each stored `page`.

        A page whose file is truncated or fails its checksum has at least one damaged line, and is
        omitted if it is entirely unreadable.
        """
        # Split before each record so only the last chunk ends in a newline. The reader emits that
        # chunk only after reaching EOF, by which point it has verified the whole file.
        chunks = self._text(lineSep="\n{", ignoreCorruptFiles=True)
        chunk = F.col("value")
        text = F.when(chunk.startswith("{"), chunk).otherwise(
            F.concat(F.lit("{"), chunk)
        )
        is_last = chunk.endswith("\n")
        text = F.when(is_last, F.left(text, F.length(text) - 1)).otherwise(text)
        lines = chunks.select(
            "page",
            is_last.alias("is_last"),
            F.explode(F.split(text, "\n")).alias("line"),
        ).withColumn("is_intact", F.json_object_keys("line").isNotNull())
        is_truncated = (~F.bool_or("is_last")).cast("bigint")
        return lines.groupBy("page").agg(
            F.count_if("is_intact").alias("records"),
            F.greatest(F.count_if(~F.col("is_intact")), is_truncated).alias(
                "damaged_lines"
            ),
        )

    def validate(self) -> list[Check]:
        """Validate the stored pages against the manifest."""
        manifest = read_manifest(self.spark, self.folder)
        totals = self.page_sizes().agg(
            F.count("*"), sum_or_zero("records"), sum_or_zero("damaged_lines")
        )
        page_count, record_count, damaged_line_count = totals.first()
        return [
            Check("page_count", manifest["total_pages"], page_count),
            Check("record_count", manifest["total_records"], record_count),
            Check("damaged_lines", 0, damaged_line_count),
        ]

    def _text(self, **options: str | bool) -> DataFrame:
        df = self.spark.read.load(self.folder, "text", **options)
        return (
            df
            if "page" in df.columns
            else df.withColumn("page", F.lit(None).cast("int"))
        )
