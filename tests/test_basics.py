"""Building-block jobs against the same statements in plain SQL."""

from __future__ import annotations

import os

import pytest

from silverbeam.plans import basics as b
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (b.project_job, b.PROJECT_SQL),
        (b.derive_columns_job, b.DERIVE_COLUMNS_SQL),
        (b.year_of_job, b.YEAR_OF_SQL),
        (b.month_of_job, b.MONTH_OF_SQL),
        (b.exclude_values_job, b.EXCLUDE_VALUES_SQL),
        (b.count_by_job, b.COUNT_BY_SQL),
        (b.sort_job, b.SORT_SQL),
        (b.derived_table_job, b.DERIVED_TABLE_SQL),
        (b.group_by_ordinal_job, b.GROUP_BY_ORDINAL_SQL),
        (b.temp_view_job, b.TEMP_VIEW_SQL),
        (b.cast_columns_job, b.CAST_COLUMNS_SQL),
        (b.external_table_job, b.EXTERNAL_TABLE_SQL),
    ],
)
def test_building_blocks_match_sql(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), sql, odd)


def test_sort_puts_nulls_first(spark, data_root):
    rows = b.sort_job(spark, os.path.join(data_root, "odd")).limit(3).collect()
    assert rows[0].city is None
