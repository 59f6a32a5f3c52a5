"""Swap staged files into a table, keeping the replaced files as a backup.

Spark's built-in overwrite deletes the old files first, so an interrupted write can lose data
permanently, and a bad run cannot be rolled back.
"""

import json
from collections.abc import Callable, Collection
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from farebook.sources.files import Folder


class Staging:
    """Manages the staging folder ``_<name>`` next to a table's folder ``<name>``."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._parent, _, self._name = table_path.rstrip("/").rpartition("/")
        self._spark = spark
        self.path = f"{self._parent}/_{self._name}"

    def new_location(self) -> str:
        """Return a new staging path for files that may later be swapped in."""
        return f"{self.path}/staged-{_now()}/new/{self._name}"

    def commit_to(
        self,
        location: str,
        to_remove: Collection[str],
        to_add: Collection[str],
        metadata: dict,
    ) -> None:
        """Commit a manifest of the table folder entries to swap; '' means the folder itself."""
        staged_dir = Folder(self._spark, location.removesuffix(f"/new/{self._name}"))
        manifest = {
            "outgoing": sorted(to_remove),
            "incoming": sorted(to_add),
            "then": metadata,
        }
        staged_dir.write_text("swap.json", json.dumps(manifest))
        staged_dir.move_to(f"{self.path}/ready")

    def finish(self, on_complete: Callable[[dict], None]) -> None:
        """Apply or resume the committed swap, if any, and pass its metadata to ``on_complete``."""
        ready_dir = Folder(self._spark, f"{self.path}/ready")
        if not ready_dir.exists():
            return
        manifest = json.loads(ready_dir.read_text("swap.json"))
        to_remove = set(manifest["outgoing"])
        for entry in sorted(to_remove.union(manifest["incoming"])):
            target, backup, staged = (
                Folder(self._spark, f"{base}/{self._name}/{entry}")
                for base in (
                    self._parent,
                    f"{self.path}/ready/old",
                    f"{self.path}/ready/new",
                )
            )
            if entry in to_remove and not backup.exists():
                target.move_to(backup.uri)
            if staged.exists():
                staged.move_to(target.uri)
        on_complete(manifest["then"])
        ready_dir.move_to(f"{self.path}/replaced-{_now()}")

    def leftovers(self) -> list[str]:
        """List the backup folders and any staged folders older than the latest completed swap."""
        folder = Folder(self._spark, self.path)
        backups = folder.names("replaced-*")
        last_swap_ts = max(backups, default="").removeprefix("replaced-")
        stale = [
            name for name in folder.names("staged-*") if name < f"staged-{last_swap_ts}"
        ]
        return [f"{self.path}/{name}" for name in backups + stale]


def _now() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
