"""Tables fed by streams: same rows however they are split into batches, and no growth with batches."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from deckhand.sources import Tables
from deckhand.streaming.events import CURRENT_OFFERS_SQL, current_offers, latest_offers, offer_rows
from deckhand.streaming.keyed import KeyedTable, latest_batch
from tests.compare import assert_same_rows


def folders(path: str) -> set[str]:
    return {os.path.relpath(at, path) for at, _, files in os.walk(path) if "_SUCCESS" in files}


def complete(table: KeyedTable, batch: int) -> None:
    """Note a batch as done, as a stream's checkpoint does."""
    os.makedirs(f"{table.checkpoint}/commits", exist_ok=True)
    with open(f"{table.checkpoint}/commits/{batch}", "w") as file:
        file.write("v1\n{}")


def test_latest_rows_survive_merges_and_repeated_batches(spark, tmp_path):
    rng, table, want = random.Random(2), KeyedTable(str(tmp_path), latest_batch("key"), merge_every=3), {}
    for batch in range(14):
        rows = {rng.choice([None, *range(20)]): rng.randrange(1000) for _ in range(5)}
        frame = spark.createDataFrame(list(rows.items()), "key long, value long")
        if batch % 4 == 1:  # a stop during the batch: it wrote other rows, and is repeated
            table.write(frame.withColumn("value", -F.col("value")).limit(2), batch)
            assert {r.key: r.value for r in table.read(spark).collect()} == want
        table.write(frame, batch)
        complete(table, batch)
        want |= rows
        assert {r.key: r.value for r in table.read(spark).collect()} == want
        assert len(folders(str(tmp_path))) <= 2 * 3


@pytest.mark.parametrize("source", ["root", "odd_root"])
def test_offers_do_not_depend_on_the_order_of_arrival(spark, request, source, tmp_path):
    con = request.getfixturevalue("duck" if source == "root" else "odd_duck")
    inventory = Tables(spark, request.getfixturevalue(source)).seller_inventory_daily
    table = KeyedTable(f"{tmp_path}/merged", latest_offers, merge_every=2)
    split = F.pmod(F.xxhash64("price_usd", "date_et"), F.lit(5))
    for batch in range(5):
        # Every batch repeats rows of the one before.
        part = inventory.filter(split.isin(batch, batch - 1))
        table.write(offer_rows(part), batch)
        complete(table, batch)
    found = table.read(spark).filter("offer IS NOT NULL").groupBy("sku_id", "seller_id", "date_et").agg(
        F.min("offer.price_usd").alias("price_usd"), F.sum("offer.quantity").alias("quantity"))
    assert_same_rows(found, con, CURRENT_OFFERS_SQL)


def test_a_stream_goes_on_where_it_stopped(spark, root, duck, tmp_path):
    inventory = Tables(spark, root).seller_inventory_daily
    for i in range(3):
        inventory.filter(F.col("sku_id") % 3 == i).write.mode("append").parquet(f"{tmp_path}/in/seller_inventory_daily.parquet")
        found = current_offers(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_same_rows(found, duck, CURRENT_OFFERS_SQL)
