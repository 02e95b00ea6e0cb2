"""A crash-safe, stage-and-swap commit protocol for folders of plain files.

Spark's overwrite mode deletes the old files before writing the new ones. This module instead keeps a history
next to each folder, at ``_history/<folder>``. New files are fully written to ``<run>/staged`` in that history and
then renamed into place, while the files they replace are retained in ``<run>/retired``. A pending manifest lists
the renames until they complete, so the next run can roll them back if the writer is killed mid-swap. Only one
writer per folder is supported at a time.

On stores where a rename copies the data, a full overwrite moves no data files: the new files are written once to
``_versions/<run>`` inside the folder, and a small pointer file, ``<number>.current``, is swapped in last. The
pointer is deliberately not hidden, so engines that read the folder directly fail instead of returning stale rows.
"""

import json
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from gridtarn.sources.storage import OwnedFolder, Store, join, without_globs

HISTORY_FOLDER = "_history"
VERSIONS_FOLDER = "_versions"
POINTER_SUFFIX = ".current"
ROOT_PATHS = ("",)
RENAMES_COPY_SETTING = "spark.gridtarn.renamesCopy"

# URI schemes of stores that implement rename as a copy.
_OBJECT_STORES = ("s3", "s3a", "s3n", "gs", "wasb", "wasbs", "oss")
_PARALLEL_RENAMES = 16


@dataclass(frozen=True)
class Swap:
    """Manifest of one run's renames. Paths are relative to ``within`` in the live folder; ``""`` is ``within`` itself.

    ``superseded`` is the version that a new version replaced, or ``""`` if it replaced the unversioned files.
    """

    run: str
    swapped_at: str
    outgoing: list[str]
    incoming: list[str]
    notes: Mapping[str, Any]
    within: str = ""
    superseded: str | None = None


def strip_version(location: str) -> str:
    """Strip the version subfolder from a ``LiveFolder.location`` to get the live folder's path."""
    return location.partition(f"/{VERSIONS_FOLDER}/")[0]


class LiveFolder:
    """A folder that is updated through staged swaps and may have concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.store = Store(spark, path)
        self.path = self.store.absolute(path)
        parent, self.name = posixpath.split(self.path)
        self.history = join(parent, HISTORY_FOLDER, self.name)
        self._pending = join(self.history, "_swaps", "pending.json")
        self._receipts = join(self.history, "_swaps", "finished")

    def version(self) -> str:
        """Return the current version's subfolder, or ``""`` if the folder is unversioned."""
        pointers = self._pointers()
        if pointers and (swap := self.unfinished_swap()):
            pointers -= set(swap.incoming)
        return (
            join(VERSIONS_FOLDER, self.store.read_text(join(self.path, max(pointers))))
            if pointers
            else ""
        )

    def location(self) -> str:
        return join(self.path, self.version())

    def keeps_versions(self) -> bool:
        """Return whether renames copy data (per the config, else the URI scheme) or the folder is already versioned."""
        scheme_default = str(self.path.partition(":")[0] in _OBJECT_STORES)
        return self._spark.conf.get(
            RENAMES_COPY_SETTING, scheme_default
        ).lower() == "true" or bool(self.version())

    def publish(
        self,
        write: Callable[[str], None],
        *,
        replacing: Iterable[str] = (),
        as_version: bool = False,
        change_id: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Swap | None:
        """Call ``write`` on a staging folder, then swap its output in for the paths in ``replacing``.

        With ``as_version``, the output goes directly to a new version that replaces all content. A ``change_id``
        makes the call idempotent: the change is applied at most once, and later attempts return None.
        """
        self.recover()
        if change_id and self.notes_of(change_id) is not None:
            return None
        run_id = _generate_run_id()
        commit_path = self._receipt(change_id or run_id)
        run_folder = OwnedFolder(self._spark, join(self.history, run_id))
        staging_folder = OwnedFolder(self._spark, self._staged(run_id))
        version = (
            OwnedFolder(self._spark, join(self.path, VERSIONS_FOLDER, run_id))
            if as_version
            else None
        )
        try:
            write((version or staging_folder).path)
            swap = (
                self._plan_switch(run_id, notes or {})
                if version
                else self._plan(run_id, replacing, notes or {})
            )
            self._note(swap, self._pending)
            self._move_all(
                swap.outgoing, join(self.path, swap.within), self.retired(run_id)
            )
            self._move_all(
                swap.incoming, staging_folder.path, join(self.path, swap.within)
            )
            self.store.move(self._pending, commit_path)
        finally:
            self.recover()
            (
                staging_folder
                if self.store.exists(self.retired(run_id))
                else run_folder
            ).remove()
            if version and not self.store.exists(commit_path):
                version.remove()
        self._spark.catalog.refreshByPath(self.path)
        return swap

    def record(self, change_id: str, notes: Mapping[str, Any] | None = None) -> None:
        """Write a commit record for a change made by another engine."""
        self._note(
            Swap(_generate_run_id(), _utc_now_iso(), [], [], notes or {}),
            self._receipt(change_id),
        )

    def recover(self) -> None:
        """Roll back the renames of an unfinished swap. Idempotent, even if the rollback itself is interrupted."""
        swap = self.unfinished_swap()
        if swap is None:
            return
        live_dir = join(self.path, swap.within)
        retired_dir = self.retired(swap.run)
        self._move_all(self.arrived(swap), live_dir, self._staged(swap.run))
        self._move_all(
            [p for p in swap.outgoing if self.store.exists(join(retired_dir, p))],
            retired_dir,
            live_dir,
        )
        self.store.move(self._pending, join(self.history, swap.run, "_undone.json"))

    def unfinished_swap(self) -> Swap | None:
        return self._read_swap(self._pending)

    def arrived(self, swap: Swap) -> list[str]:
        """Return the incoming paths that an unfinished swap has already moved into the live folder."""
        return [
            path
            for path in swap.incoming
            if not self.store.exists(join(self._staged(swap.run), path))
        ]

    def retired(self, run_id: str) -> str:
        return join(self.history, run_id, "retired")

    def notes_of(self, change_id: str) -> Mapping[str, Any] | None:
        """Return a change's commit metadata (``notes``), or None if it has not been committed."""
        swap = self._read_swap(self._receipt(change_id))
        return None if swap is None else swap.notes

    def finished_swaps(self) -> DataFrame:
        """Return the ``run``, ``swapped_at`` time (UTC) and ``superseded`` version of each committed change."""
        commit_paths = (
            [without_globs(self._receipts)] if self.store.exists(self._receipts) else []
        )
        return self._spark.read.schema(
            "run string, swapped_at timestamp_ntz, superseded string"
        ).json(commit_paths)

    def _present(self, live_dir: str, paths: Iterable[str]) -> set[str]:
        """Return the ``paths`` that exist, collapsing them into their subfolder when they cover all of its entries."""
        paths_by_parent = defaultdict(set)
        for path in paths:
            paths_by_parent[posixpath.dirname(path)].add(path)
        covered_dirs, remaining = set(), set()
        for parent, children in paths_by_parent.items():
            entries = {
                join(parent, name) for name in self.store.names(join(live_dir, parent))
            }
            if parent and entries and children >= entries:
                covered_dirs.add(parent)
            else:
                remaining |= children & entries
        return (
            self._present(live_dir, remaining | covered_dirs)
            if covered_dirs
            else remaining
        )

    def _plan(
        self, run_id: str, replacing: Iterable[str], notes: Mapping[str, Any]
    ) -> Swap:
        """Plan a swap with the fewest renames, moving whole folders where possible so that none is left empty."""
        version = self.version()
        replacing = set(replacing)
        live_dir = join(self.path, version)
        if "" in replacing or not self.store.exists(live_dir):
            return Swap(
                run_id,
                _utc_now_iso(),
                [""] if self.store.exists(live_dir) else [],
                [""],
                notes,
                version,
            )
        outgoing = self._present(live_dir, replacing)
        incoming = []
        unvisited = [""]
        while unvisited:
            folder = unvisited.pop()
            retained_paths = {
                join(folder, name) for name in self.store.names(join(live_dir, folder))
            } - outgoing
            for name in self.store.names(join(self._staged(run_id), folder)):
                path = join(folder, name)
                if path not in retained_paths:
                    incoming.append(path)
                elif self.store.is_folder(join(live_dir, path)):
                    unvisited.append(path)
                elif not name.startswith("_"):
                    raise FileExistsError(join(live_dir, path))
        return Swap(
            run_id, _utc_now_iso(), sorted(outgoing), sorted(incoming), notes, version
        )

    def _plan_switch(self, run_id: str, notes: Mapping[str, Any]) -> Swap:
        """Stage a pointer file for the run's version, using the next sequence number."""
        sequence_numbers = [
            int(name.removesuffix(POINTER_SUFFIX)) for name in self._pointers()
        ]
        pointer = f"{max(sequence_numbers, default=0) + 1:09}{POINTER_SUFFIX}"
        self.store.create_text(join(self._staged(run_id), pointer), run_id)
        return Swap(
            run_id, _utc_now_iso(), [], [pointer], notes, superseded=self.version()
        )

    def _pointers(self) -> set[str]:
        names = (
            self.store.names(self.path)
            if self.store.exists(join(self.path, VERSIONS_FOLDER))
            else ()
        )
        return {name for name in names if name.endswith(POINTER_SUFFIX)}

    def _note(self, swap: Swap, path: str) -> None:
        temp_path = join(self.history, swap.run, "_swap.json")
        self.store.create_text(temp_path, json.dumps(asdict(swap)))
        self.store.move(temp_path, path)

    def _move_all(self, paths: list[str], source: str, target: str) -> None:
        with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
            list(
                pool.map(
                    lambda path: self.store.move(
                        join(source, path), join(target, path)
                    ),
                    paths,
                )
            )

    def _read_swap(self, path: str) -> Swap | None:
        return (
            Swap(**json.loads(self.store.read_text(path)))
            if self.store.exists(path)
            else None
        )

    def _staged(self, run_id: str) -> str:
        return join(self.history, run_id, "staged")

    def _receipt(self, change_id: str) -> str:
        return join(self._receipts, f"{quote(change_id, safe='')}.json")


def _generate_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def _utc_now_iso() -> str:
    return f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%S}"
