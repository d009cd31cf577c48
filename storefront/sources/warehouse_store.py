"""One lasting warehouse whose tables are replaced together, run by run."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from storefront.sources.shared_files import SharedFiles


class WarehouseStore:
    """Readers name a table and get it as of the newest run.

    A run builds all its tables in a folder of its own, which is then published in one step:
    readers find the tables of one run, complete, or those of another.  Runs are ordered by
    date, and a run that is repeated takes the place of the one before.  Folders of earlier runs
    stay, so that readers who have begun can finish; how long to keep them is for the owner of
    the storage to decide.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = SharedFiles(spark)

    def new_folder(self) -> str:
        """A folder for a run that isn't published yet."""
        return f"{self.root}/_staging/{uuid.uuid4().hex}"

    def publish(self, staged: str, run_date: dt.date, tables: dict[str, str | list[str]],
                notes: dict | None = None) -> str:
        """Make the run in ``staged`` that of ``run_date``.  ``tables`` gives the path of each table, or
        the paths of its parts, which may lie in earlier runs.  Returns the run's name."""
        repeated = len([r for r in self.runs() if r.startswith(f"run-{run_date}")])
        name = f"run-{run_date}-{repeated:06d}"
        placed = {table: [p.replace(staged, f"{self.root}/{name}", 1).removeprefix(f"{self.root}/")
                          for p in ([paths] if isinstance(paths, str) else paths)] for table, paths in tables.items()}
        self.files.write_text(f"{staged}/run.json", json.dumps({"tables": placed, "notes": notes or {}}))
        if not self.files.publish(staged, f"{self.root}/{name}"):
            raise RuntimeError(f"{self.root}: another run of {run_date} ended in the meantime")
        return name

    def runs(self) -> list[str]:
        return [n for n in self.files.names(self.root) if n.startswith("run-")]

    def newest(self, before: dt.date | None = None) -> str | None:
        """The name of the newest run, or of the newest one of an earlier day than ``before``."""
        found = [r for r in self.runs() if before is None or r < f"run-{before}"]
        return found[-1] if found else None

    def _described(self, run: str | None) -> dict:
        run = run or self.newest()
        if run is None:
            raise LookupError(f"{self.root}: no run has been published yet")
        return json.loads(self.files.read_text(f"{self.root}/{run}/run.json"))

    def notes(self, run: str | None = None) -> dict:
        """What the run, or the newest one, noted for later ones."""
        return self._described(run)["notes"]

    def paths(self, run: str | None = None) -> dict[str, list[str]]:
        """The paths of each table's parts."""
        return {name: [f"{self.root}/{p}" for p in parts] for name, parts in self._described(run)["tables"].items()}

    def table(self, name: str, run: str | None = None) -> DataFrame:
        """A table as of ``run``, or of the newest one."""
        return reduce(DataFrame.unionByName, map(self.spark.read.parquet, self.paths(run)[name]))
