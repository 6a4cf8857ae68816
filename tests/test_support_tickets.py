"""Seller support-ticket contacts over made-up tickets."""

from __future__ import annotations

import datetime as dt

from deckhand.plans.audiences import support_ticket_contacts
from deckhand.sources import Tables

NOW = dt.datetime(2026, 3, 1, 9, 0)
OLD = dt.datetime(2025, 6, 1, 9, 0)


def test_seller_tickets_with_and_without_orders(spark):
    tickets = spark.createDataFrame([
        ("Seller Help - Orders", "A-1", "One@x.test", "shop1@x.test", NOW),
        ("Seller Help - Orders", " a-1", "one@x.test", "shop1@x.test", NOW),   # the same contact again
        ("Seller Help - Account", None, None, "acct@x.test", NOW),            # no order
        ("Seller Help - Orders", "Z-9", "gone@x.test", None, NOW),            # number of no order
        ("Buyer Help - Orders", "A-1", "buyer@x.test", None, NOW),            # a buyer's form
        ("Seller Help - Orders", "A-1", "old@x.test", None, OLD),             # too old
        (None, "A-1", "noform@x.test", None, NOW),
    ], "form_name string, order_number string, requester_email string, account_email string, "
       "received_at timestamp_ntz")
    seller_orders = spark.createDataFrame([("A-1", 100)], "order_number string, seller_id long")
    sellers = spark.createDataFrame([(100, 5000, "shop@x.test")], "id long, entity_id long, contact_email string")
    got = {tuple(r) for r in support_ticket_contacts(
        Tables.of(spark, support_tickets=tickets, seller_orders=seller_orders, sellers=sellers),
        as_of=dt.date(2026, 4, 1)).collect()}
    assert got == {(5000, "shop@x.test", "one@x.test", "shop1@x.test"), (None, None, None, "acct@x.test"),
                   (None, None, "gone@x.test", None)}
