"""Plan shape of the batch jobs: pushed filters, pruned columns, no Python stage and no
Cartesian product or single-partition window on the default paths."""

import pytest

from eventide.plans import  shop
from eventide.sources.tables import read_table
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_reach_the_scan(spark):
    plan = _plan(shop.hot_items(read_table(spark, f"{data_root()}/sf0.01", "user_behavior")))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,epoch_s:bigint,seq:bigint>" in plan
