"""The Spark ledger equals an independently written SQL ledger on whole tables."""

import os

import pytest

from tallyspark.plans import sales
from tallyspark.plans import sql as ledger_sql

from helpers import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_ledger_matches_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(sales.daily_sales_ledger(spark, root), duck(root), ledger_sql.load("daily_sales_ledger"))


def test_taxable_slice_matches_sql(spark, sf001):
    sql = ledger_sql.ledger_slice(["Subject to Tax", "Sales Tax"])
    assert_same(sales.taxable_sales_and_tax(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_trail_adds_up_to_ledger(spark, folder):
    from pyspark.sql import functions as F

    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    control = sales.ledger_trail_consistency(spark, root)
    assert control.count() > 0
    assert control.where(F.col("difference") != 0).count() == 0
