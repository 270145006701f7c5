"""Crediting one party's sales to the ad contacts in another party's data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datacollab.functions import time as T
from datacollab.plans import ordered
from datacollab.plans.split_scan import Scan

CONTACTS = ("view", "click")
SALE = "purchase"


def attribute_purchases(events: DataFrame, days: int = 7) -> DataFrame:
    """Each purchase with the same user's last view or click in the ``days`` before it.

    Contacts at the time of the purchase and exactly ``days`` before count.  Of
    contacts at one instant the one with the greatest ``event_id`` is the last,
    and of those with equal ids a view.  Purchases without a contact, a user or a
    time keep NULL in ``contact_id, contact_type`` and ``seconds``.

    Contacts and purchases of a user form one sequence, so each purchase looks
    back once, however many contacts a user has.
    """
    kind = F.col("event_type")
    known = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    at = F.col("ts").cast("timestamp")
    sequence = events.where((kind == SALE) | (kind.isin(*CONTACTS) & known)).select(
        "event_id", "user_id", "value", at.alias("ts"), (kind == SALE).alias("is_sale"), (kind == "view").alias("is_view"),
        F.when(kind != SALE, F.struct("event_id", "event_type", at.alias("ts"))).alias("contact"))
    last = ordered.scan(sequence, ["user_id"], ["ts", "is_sale", "event_id", "is_view"], [Scan("last_contact", "last", "contact")])
    contact = F.col("last_contact")
    in_time = F.unix_micros("ts") - F.unix_micros(contact["ts"]) <= days * T.MICROS_PER_DAY
    return last.where("is_sale").select(
        "event_id", "user_id", "value", F.when(in_time, contact["event_id"]).alias("contact_id"),
        F.when(in_time, contact["event_type"]).alias("contact_type"),
        F.when(in_time, T.whole_seconds_between(contact["ts"], F.col("ts"))).alias("seconds"))


# The same over seven days, as SQL that compares every purchase with all contacts of its user.
ATTRIBUTE_PURCHASES_SQL = """
WITH sales AS (SELECT row_number() OVER () AS n, * FROM events WHERE event_type = 'purchase'),
     ranked AS (SELECT s.n, c.event_id, c.event_type, c.ts,
                       row_number() OVER (PARTITION BY s.n ORDER BY c.ts DESC, c.event_id DESC, c.event_type DESC) AS place
                  FROM sales s JOIN events c ON c.user_id = s.user_id AND c.event_type IN ('view', 'click')
                   AND c.ts BETWEEN s.ts - INTERVAL 7 DAY AND s.ts)
SELECT s.event_id, s.user_id, s.value, r.event_id AS contact_id, r.event_type AS contact_type,
       CAST(floor((epoch_us(s.ts) - epoch_us(r.ts)) / 1000000) AS BIGINT) AS seconds
  FROM sales s LEFT JOIN ranked r ON r.n = s.n AND r.place = 1
"""
