"""Resumable full refresh from the source feed through Bronze, Silver, Gold and serving."""

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import SparkSession

from civiclake.bronze.ingest import PAGE_SIZE, ingest_feed
from civiclake.bronze.table import BronzeTable
from civiclake.checks import Check, require_passed
from civiclake.gold.build import build_gold
from civiclake.gold.registry import GOLD_TABLES
from civiclake.gold.serving import check_served_tables, load_database, serve_gold
from civiclake.gold.validation import validate_gold
from civiclake.silver.build import build_silver
from civiclake.silver.validation import validate_silver
from civiclake.sources import files
from civiclake.sources.database import Database
from civiclake.sources.feeds import Feed
from civiclake.sources.manifests import write_manifest

LAYERS = ("bronze", "silver", "gold", "serving")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FullRefresh:
    """Rebuild every layer under `output_dir` from the feed.

    Each layer reads only the previous layer's persisted output and is validated before it is marked
    complete. Tables are registered as session views and also loaded into `database`, if given.
    `as_of` defaults to the run's start time, which is preserved when the run is resumed.
    """

    spark: SparkSession
    feed: Feed
    output_dir: str
    cutoff: datetime
    as_of: datetime | None = None
    page_size: int = PAGE_SIZE
    database: Database | None = None
    allow_empty: bool = False

    def run(self, through: str = LAYERS[-1]) -> list[str]:
        """Build the layers up to and including `through`, and return the names of those built.

        An incomplete run with the same settings is resumed, skipping its completed layers.
        Otherwise, including after a complete run, every layer is rebuilt.
        """
        checkpoint = self._stopped_run()
        if self.as_of is None:
            started_at = (
                datetime.fromisoformat(checkpoint["settings"]["as_of"])
                if checkpoint
                else None
            )
            return replace(self, as_of=started_at or datetime.now()).run(through)
        completed = checkpoint["finished"] if checkpoint else []
        self._note_progress(completed)
        steps = {
            "bronze": lambda: self._ingest(resume=checkpoint is not None),
            "silver": self._clean,
            "gold": self._summarise,
            "serving": self._serve,
        }
        pending = [
            layer
            for layer in LAYERS[: LAYERS.index(through) + 1]
            if layer not in completed
        ]
        for layer in pending:
            log.info("building %s", layer)
            steps[layer]()
            completed.append(layer)
            self._note_progress(completed)
        return pending

    def folder(self, layer: str) -> str:
        """Return the output directory for a layer."""
        return f"{self.output_dir}/{layer}"

    def _ingest(self, resume: bool) -> None:
        bronze = BronzeTable(self.spark, self.folder("bronze"))
        ingest_feed(
            self.spark, self.feed, bronze.folder, self.cutoff, self.page_size, resume
        )
        require_passed("Bronze", bronze.validate())

    def _clean(self) -> None:
        raw_df = BronzeTable(self.spark, self.folder("bronze")).read()
        build_silver(
            raw_df, self.folder("silver"), self.as_of, allow_empty=self.allow_empty
        )
        require_passed("Silver", validate_silver(self.spark, self.folder("silver")))

    def _summarise(self) -> None:
        build_gold(self.spark, self.folder("silver"), self.folder("gold"), self.as_of)
        require_passed("Gold", validate_gold(self.spark, self.folder("gold")))

    def _serve(self) -> None:
        serve_gold(self.spark, self.folder("gold"))
        if self.database:
            load_database(self.folder("gold"), self.database)
        report = check_served_tables(self.spark, GOLD_TABLES, self.database).collect()
        checks = [
            Check(row.table_name, 0, int(not row.passed), row.error) for row in report
        ]
        require_passed("Serving", checks)
        tables = {row.table_name: {"rows": row.row_count} for row in report}
        metadata = {
            "source_layer": "gold",
            "table_count": len(tables),
            "tables": tables,
        }
        write_manifest(self.spark, self.folder("serving"), "serving", metadata)

    def _settings(self) -> dict[str, str | int]:
        return {
            "source": self.feed.source,
            "cutoff": self.cutoff.isoformat(),
            **({"as_of": self.as_of.isoformat()} if self.as_of else {}),
            "page_size": self.page_size,
        }

    def _stopped_run(self) -> dict | None:
        """Return the checkpoint of an incomplete run matching all provided settings, or None."""
        checkpoint = files.read_json(self.spark, f"{self.output_dir}/_progress.json")
        if checkpoint is None or LAYERS[-1] in checkpoint["finished"]:
            return None
        return (
            checkpoint
            if self._settings().items() <= checkpoint["settings"].items()
            else None
        )

    def _note_progress(self, completed: list[str]) -> None:
        checkpoint = {"settings": self._settings(), "finished": completed}
        files.write_json(self.spark, f"{self.output_dir}/_progress.json", checkpoint)
