"""Whom a campaign may write to."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.functions.text import trim_space
from shopscope.operators.cleaning import latest_version


def email_address(email: Column) -> Column:
    """The email without outer white space and with A-Z in lower case; null if nothing is left."""
    return F.nullif(F.translate(trim_space(email), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def campaign_mailing_list(current: DataFrame, segments: DataFrame, choices: DataFrame) -> DataFrame:
    """One customer per email address, without the addresses of anyone who refuses contact.

    A customer's latest choice decides.  One refusal blocks the address for all
    customers who share it, also if the refusing one is in no segment.  Of the
    customers in a segment, the one with the highest spend is written to, at equal
    spend the one with the lowest id.  That one is found first, in one
    aggregation with partial results, however many share an address.  ``segments``
    holds the emails too, so only those who refuse are looked up in ``current``.
    """
    refusing = latest_version(choices.select("customer_id", "chosen_at", "opted_out"), "customer_id", "chosen_at").where("opted_out")
    blocked = current.join(refusing, "customer_id", "left_semi").select(email_address(F.col("email")).alias("address"))
    shown = ["customer_id", "name", "country", "customer_segment", "monetary_spend"]
    candidate = F.struct((-F.col("monetary_spend")).alias("order"), *shown)
    chosen = segments.select(email_address(F.col("email")).alias("address"), candidate.alias("candidate")).where(
        "address is not null").groupBy("address").agg(F.min("candidate").alias("chosen"))
    return chosen.join(blocked, "address", "left_anti").select(F.col("address").alias("email"), *[f"chosen.{c}" for c in shown])
