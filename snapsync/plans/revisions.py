"""Detect snapshots that were revised after downstream tables were derived from them."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from snapsync.sources.store import StoredTable

log = logging.getLogger(__name__)


def reset_if_revised(
    tables: Sequence[StoredTable], checksums: Mapping[date, str]
) -> None:
    """Truncate the tables if a snapshot on or before their last applied date has changed or arrived late.

    Intended for tables that apply each date once and in order, such as an SCD Type 2 history: a late row affects
    every later date, so the caller must replay all dates. Call this before applying the first date of each run. Old
    snapshots may be purged from the archive, but a rebuild is then impossible, so a revision raises `ValueError` and
    leaves the tables unchanged.
    """
    current_checksums = {
        day.isoformat(): checksum for day, checksum in checksums.items()
    }
    checkpoint_table = tables[-1]
    stored_checksums = checkpoint_table.head.notes.get("checksums", current_checksums)
    applied_dates = [
        day
        for day in current_checksums
        if any(table.has_applied(day) for table in tables)
    ]
    if revised_dates := ", ".join(
        sorted(
            day
            for day in applied_dates
            if stored_checksums.get(day) != current_checksums[day]
        )
    ):
        if missing_dates := ", ".join(
            sorted(stored_checksums.keys() - current_checksums.keys())
        ):
            raise ValueError(
                f"{revised_dates} has changed, but {checkpoint_table.path} cannot be rebuilt without {missing_dates}"
            )
        log.warning(
            "%s has changed since it was applied; rebuilding %s",
            revised_dates,
            checkpoint_table.path,
        )
        # Reset the table holding the checksums last, so a retry after an interruption still detects the revision.
        for table in tables:
            table.reset(table.read().schema, table.head.key, table.head.layout)
    checkpoint_table.note(checksums=stored_checksums | current_checksums)
