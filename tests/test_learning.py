"""Learning queries judged on held-out shoppers and on co-occurrence structure."""

import collections
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry import commands
from basketry.plans.publish import TableStore


def test_segments_cover_every_shopper_once(spark, sf001):
    seg = commands.shopper_segments(spark, sf001)
    fact = commands.fact_orders(spark, sf001)
    users = fact.where("user_id IS NOT NULL").select("user_id").distinct().count()
    assert seg.count() == users == seg.select("user_id").distinct().count()
    assert seg.select("segment").distinct().count() == 5


def test_embeddings_cover_every_product(spark, sf001):
    emb = commands.product_embeddings(spark, sf001)
    bought = commands.fact_order_items(spark, sf001).where("product_id IS NOT NULL").select("product_id")
    assert bought.join(emb, "product_id", "left_anti").count() == 0
    assert emb.select(F.size("embedding").alias("n")).distinct().collect()[0].n == 32


def test_recommender_keeps_up_with_favourites(spark, sf001):
    row = commands.evaluate_recommendations(spark, sf001).first()
    assert row.shoppers >= 1000 and row.recommender_recall >= 0.95 * row.favourites_recall
