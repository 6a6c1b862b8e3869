"""Replacing a stored table without ever exposing a half-written one.

A table written by :func:`write_table` is a folder holding four data slots
(``_slot-0`` to ``_slot-3``), a ``_current`` file naming the slot that holds
the committed contents, and optionally a ``_pinned`` file naming the slots
that a serving table may read (see :func:`pin_slots`). A write goes to a slot
that is neither current nor pinned (Spark's overwrite replaces what that slot
held), and only after the Spark job has succeeded is ``_current`` replaced,
with an atomic rename. So:

* a write that fails part-way leaves the previous contents readable;
* a table computed from the same path can be written back, because the job
  reads one slot and writes another;
* a serving table published over an earlier version keeps reading complete
  data even when later writes happen before it is published again;
* the schema is replaced along with the data;
* older versions stay in the idle slots and are overwritten by later writes;
  readers of the table never see them.

Slot names start with ``_`` so a plain Spark read of the folder finds no
data files instead of mixing versions; use
:func:`silverbeam.sources.tables.read_table` or :func:`current_location`.

The pointer file lives next to the data: on local paths it is written with
the local file API, on ``hdfs://``, ``s3a://`` and other URIs through Hadoop's
file system API (see ``sinks.storage``). Pass ``format="delta"`` where Delta
Lake is installed to let its transaction log do the same job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from silverbeam.sinks.storage import read_text, replace_text

POINTER = "_current"
PIN = "_pinned"
SLOTS = ("_slot-0", "_slot-1", "_slot-2", "_slot-3")


def _read_lines(path: str, name: str) -> list[str]:
    text = read_text(f"{path.rstrip('/')}/{name}")
    return text.splitlines() if text else []


def _pointer(path: str) -> list[str]:
    return _read_lines(path, POINTER)


def pinned_slots(path: str) -> set[str]:
    """Slots that a serving table may read."""
    return set(_read_lines(path, PIN)) & set(SLOTS)


def current_slot(path: str) -> str | None:
    """Name of the committed slot of the table at ``path``, or None."""
    lines = _pointer(path)
    name = lines[0].strip() if lines else None
    return name if name in SLOTS else None


def current_note(path: str) -> str | None:
    """The note committed with the current contents (see ``write_table``), or None."""
    lines = _pointer(path)
    return lines[1] if len(lines) > 1 and current_slot(path) else None


def current_location(path: str) -> str:
    """Folder holding the committed data of the table at ``path``.

    A folder not written by :func:`write_table` is returned unchanged, so plain
    Parquet folders read as they are.
    """
    slot = current_slot(path)
    return os.path.join(path, slot) if slot else path


def _replace_file(path: str, name: str, lines: list[str]) -> None:
    replace_text(f"{path.rstrip('/')}/{name}", "".join(line.replace("\n", " ") + "\n" for line in lines))


def _commit(path: str, slot: str, note: str | None) -> None:
    _replace_file(path, POINTER, [slot] if note is None else [slot, note])


def pin_slots(path: str, slots: set[str]) -> None:
    """Mark ``slots``, at most two, as read by a serving table; writes avoid
    them until others are pinned."""
    _replace_file(path, PIN, sorted(slots))


def write_table(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    note: str | None = None,
) -> str:
    """Replace the table at ``path`` with ``df``; return the committed data folder.

    ``note`` (one line) is committed atomically with the contents and read
    back with :func:`current_note`; streaming sinks record the last applied
    micro-batch there. Missing parent folders are created. With ``format="delta"`` the write is a
    plain Delta overwrite with schema replacement, since Delta commits
    atomically by itself.
    """
    writer = df.write.format(format).mode("overwrite").options(**(options or {}))
    if format == "delta":
        writer.option("overwriteSchema", "true").save(path)
        return path
    busy = {current_slot(path), *pinned_slots(path)}
    target = next(slot for slot in SLOTS if slot not in busy)
    location = os.path.join(path, target)
    writer.save(location)
    _commit(path, target, note)
    return location
