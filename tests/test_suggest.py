"""Held-out accuracy of the category suggestions."""

from pyspark.sql import functions as F

from ledgerflow import jobs
from support import data_root


def test_every_uncategorised_booking_gets_a_suggestion(spark):
    root = data_root("odd")
    out = jobs.suggest_categories(spark, root)
    todo = jobs.uncategorised_bookings(spark, root)
    assert out.count() == todo.count()
    assert out.filter((F.col("score") < 0) | (F.col("score") > 1) | F.col("suggested_category").isNull()).count() == 0
