"""All-or-nothing replacement of multiple directory entries, with rollback on failure.

New entries are staged and then renamed into place. The entries they replace are moved to a backup
directory and kept: nothing is deleted, so the swap can be rolled back at any point. A pending marker
lists the entries while the swap is in progress. Readers reject a directory with a pending swap, and
the next writer rolls it back.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shipgauge.sources import files


class UnfinishedWrite(RuntimeError):
    """Raised when a write to a directory is still in progress or was interrupted."""


def _pending_marker_path(target_dir: str) -> str:
    return f"{target_dir}/_pending"


def require_no_pending_swap(spark: SparkSession, target_dir: str) -> None:
    if files.read_text(spark, _pending_marker_path(target_dir)):
        raise UnfinishedWrite(
            f"{target_dir!r} is half written; let its job finish, or run it again"
        )


def swap_entries(
    spark: SparkSession,
    target_dir: str,
    names: Sequence[str],
    staging_dir: str,
    superseded_dir: str,
) -> None:
    """Swap the staged entries ``names`` into ``target_dir``, removing any with no staged replacement."""
    replaced_names = [
        name for name in names if files.exists(spark, f"{target_dir}/{name}")
    ]
    qualified_dirs = [
        files.qualify_path(spark, path) for path in (staging_dir, superseded_dir)
    ]
    files.write_text(
        spark,
        _pending_marker_path(target_dir),
        json.dumps([*qualified_dirs, list(names), replaced_names]),
    )
    try:
        for name in replaced_names:
            files.move(spark, f"{target_dir}/{name}", f"{superseded_dir}/{name}")
        for name in names:
            if files.exists(spark, f"{staging_dir}/{name}"):
                files.move(spark, f"{staging_dir}/{name}", f"{target_dir}/{name}")
    except Exception:
        roll_back_swap(spark, target_dir)
        raise
    files.write_text(spark, _pending_marker_path(target_dir))


def roll_back_swap(spark: SparkSession, target_dir: str) -> bool:
    """Roll back a pending swap and return whether there was one. Safe to retry."""
    if not (marker_json := files.read_text(spark, _pending_marker_path(target_dir))):
        return False
    staging_dir, superseded_dir, names, replaced_names = json.loads(marker_json)
    for name in names:
        has_backup = files.exists(spark, f"{superseded_dir}/{name}")
        if (has_backup or name not in replaced_names) and files.exists(
            spark, f"{target_dir}/{name}"
        ):
            files.move(spark, f"{target_dir}/{name}", f"{staging_dir}/{name}")
        if has_backup:
            files.move(spark, f"{superseded_dir}/{name}", f"{target_dir}/{name}")
    files.write_text(spark, _pending_marker_path(target_dir))
    return True
