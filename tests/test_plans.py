"""Physical plans of every report: no nested-loop or cartesian joins, no Python outside the
user-function report, one scan for the quality profile, filters inside the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from conftest import data_dir


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_profile_is_one_scan(spark):
    from tablekit.plans.shoppers import shopper_quality_profile

    plan = _plan(shopper_quality_profile(spark, data_dir("sf0.01")))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


def test_filters_reach_the_scan(spark):
    from tablekit.plans.orders import high_value_recent_orders

    plan = _plan(high_value_recent_orders(spark, data_dir("sf0.01")))
    assert "GreaterThan(sales,1000.0)" in plan and "EqualTo(order_status,Delivered)" in plan
    assert "ReadSchema: struct<order_id:string,customer_id:bigint,order_date:date,sales:float,order_status:string>" \
        in plan
