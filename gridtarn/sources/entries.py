"""Catalog metadata derived from a table's folder: its registered names and the partitions changed by a swap."""

import logging
from collections.abc import Iterable
from urllib.parse import quote, unquote

from gridtarn.errors import JOB_FAILURES, describe_failure
from gridtarn.sources.catalog import TableName
from gridtarn.sources.publishing import LiveFolder, Swap
from gridtarn.sources.storage import Store, join

log = logging.getLogger(__name__)

_NAMES_FOLDER = "_names"


def read_registered_names(folder: LiveFolder) -> set[TableName]:
    markers = folder.store.names(join(folder.history, _NAMES_FOLDER))
    return {TableName(*map(unquote, marker.split(","))) for marker in markers}


def record_table_name(folder: LiveFolder, name: TableName) -> None:
    """Record a catalog name as a marker file in the history folder, for writers that only know the table's path."""
    marker = ",".join(quote(part, safe="") for part in name)
    try:
        folder.store.create_text(join(folder.history, _NAMES_FOLDER, marker), "")
    except JOB_FAILURES as error:
        log.warning(
            "register %s again after each change: %s", name.sql, describe_failure(error)
        )


def get_swapped_partitions(
    folder: LiveFolder, swap: Swap, depth: int
) -> tuple[list[str], list[str]]:
    """Return the partitions that a completed swap added or replaced, and those it removed without replacement."""
    added = _find_partitions_under(
        folder.store, folder.location(), swap.incoming, depth
    )
    retired = _find_partitions_under(
        folder.store, folder.retired(swap.run), swap.outgoing, depth
    )
    return sorted(added), sorted(retired - added)


def _find_partitions_under(
    store: Store, root: str, paths: Iterable[str], depth: int
) -> set[str]:
    """Recursively find the leaf partitions at or below the given paths."""
    leaves = set()
    for path in paths:
        segments = path.split("/")
        if "=" not in segments[-1]:
            continue
        if len(segments) == depth:
            leaves.add(path)
        elif len(segments) < depth:
            leaves |= _find_partitions_under(
                store,
                root,
                (join(path, n) for n in store.names(join(root, path))),
                depth,
            )
    return leaves
