"""Keyed upserts of delivery batches into a stored table, by appending.

A stored table is a base with one row per key, written by ``write_table``, and
the batches merged since. A batch is reduced to one row per key and written
beside the base, so a merge writes as much as its batch holds, however large the
table is. Readers reduce the base and the batches together. Once the batches
outgrow the base, both are rewritten as a new base; since the base then at least
doubles, rows are rewritten a bounded number of times on average.

The reductions used here – minimum, maximum and "current version" choice –
are idempotent, commutative and associative, so:

* delivering a batch twice changes nothing;
* batches may arrive in any order and any split;
* a merge stopped part-way leaves the table as it was, and rerunning the
  remaining (or all) batches gives the same final table.

A small control file names the base and how many batches belong to it. A batch
counts once that file has been replaced, and a new base takes over with its own
pointer, at which the file that names the old base loses its meaning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from silverbeam.sinks.storage import read_text, replace_text
from silverbeam.sinks.tables import current_slot, write_table
from silverbeam.sources.files import data_size
from silverbeam.workspace import hadoop_path

Reducer = Callable[[DataFrame], DataFrame]

APPENDED = "_appended"


def _folders(path: str) -> list[str]:
    """The folder of the base and those of the batches that belong to it; nothing if there is no table."""
    slot = current_slot(path)
    if slot is None:
        return []
    named, _, count = (read_text(f"{path}/{APPENDED}") or "").strip().partition(" ")
    batches = int(count) if named == slot else 0
    return [f"{path}/{slot}", *(f"{path}/{slot}-batches/{n}" for n in range(batches))]


def read_merged(spark: SparkSession, path: str, reduce: Reducer) -> DataFrame:
    """The table at ``path``, one row per key."""
    folders = _folders(path)
    if not folders:
        raise FileNotFoundError(f"no merged table at {path}")
    rows = spark.read.parquet(*folders)
    return reduce(rows) if len(folders) > 1 else rows


def merge_batch(spark: SparkSession, path: str, batch: DataFrame, reduce: Reducer, columns: Sequence[str]) -> None:
    """Upsert ``batch`` into the table at ``path``.

    ``reduce`` maps rows with ``columns`` to one row per key with the same
    columns. One merge may run on a table at a time; reading goes on meanwhile.
    """
    path = path.rstrip("/")
    reduced = reduce(batch.select(*columns))
    folders = _folders(path)
    if not folders:
        write_table(reduced, path)
        return
    base, appended = folders[0], folders[1:]
    folder = f"{base}-batches/{len(appended)}"
    reduced.write.mode("overwrite").parquet(folder)
    replace_text(f"{path}/{APPENDED}", f"{current_slot(path)} {len(appended) + 1}\n")
    sizes = [data_size(store, place) for place, store in (hadoop_path(spark, f) for f in (base, *appended, folder))]
    if sum(sizes[1:]) > sizes[0]:
        write_table(read_merged(spark, path, reduce), path)
