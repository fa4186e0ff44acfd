"""Every job with reference SQL agrees with that SQL run on DuckDB over the same tables."""

import pytest

from changelake.jobs import gold, silver
from changelake.testing import compare


def test_published_order(spark, small_root):
    assert compare(gold.gmv_sorted(spark, small_root), small_root, gold.GMV_SORTED_SQL, ordered=True) == []
    assert compare(gold.distinct_dates(spark, small_root), small_root, gold.DISTINCT_DATES_SQL, ordered=True) == []
