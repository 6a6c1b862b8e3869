"""Checks over the whole dataset: references between its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverbeam.operators.references import Reference, check_references
from silverbeam.sources.tables import read_named
from silverbeam.workspace import checkpoint_root, scratch_folder

#: Every column of the dataset that names a row of another table.
REFERENCES = (
    Reference("members", "group_id", "community_groups", "group_id"),
    Reference("group_events", "group_id", "community_groups", "group_id"),
    Reference("group_topics", "group_id", "community_groups", "group_id"),
    Reference("member_topics", "member_id", "members", "member_id"),
    Reference("community_groups", "organizer_member_id", "members", "member_id"),
    Reference("group_topics", "topic_id", "topics", "topic_id"),
    Reference("member_topics", "topic_id", "topics", "topic_id"),
    Reference("topics", "main_topic_id", "topics", "topic_id"),
    Reference("group_events", "venue_id", "venues", "venue_id"),
    Reference("community_groups", "city_id", "cities", "city_id"),
    Reference("community_groups", "category_id", "categories", "category_id"),
)


def broken_references_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reference between two tables: rows, NULLs, and rows and values that point at no row."""
    checkpoint_root(spark)
    names = sorted({name for r in REFERENCES for name in (r.table, r.parent)})
    tables = {name: read_named(spark, tables_dir, name) for name in names}
    return check_references(tables, REFERENCES, f"{scratch_folder(spark, 'references')}/broken_values")


# The same report in plain SQL, for cross-checking with another engine.
BROKEN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{r.table}' AS table_name, '{r.column}' AS column_name, '{r.parent}' AS parent_table,
       count(*) AS row_count, count(*) FILTER (c.{r.column} IS NULL) AS null_count,
       count(c.{r.column}) FILTER (p.id IS NULL) AS broken_rows,
       count(DISTINCT c.{r.column}) FILTER (p.id IS NULL) AS broken_values
FROM {r.table} c LEFT JOIN (SELECT DISTINCT {r.parent_column} AS id FROM {r.parent}) p ON c.{r.column} = p.id"""
    for r in REFERENCES
)
