"""Which category to offer next to one that a customer already buys."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.text import KNOWN_CATEGORIES

_OFFERS = "bought array<string>, bought_category string, offered_category string, buyers_of_both long, affinity double"


def best_offers(baskets: dict[tuple[str, ...], int]) -> list[tuple]:
    """The pair of highest affinity for each set of categories, from the number of customers with each set.

    The affinity of a pair is the share of the first category's buyers who buy the
    second too.  Exact ties go to more buyers of both, then to the lower names.
    """
    together = Counter()
    for bought, customers in baskets.items():
        for a in bought:
            for b in bought:
                together[a, b] += customers
    offers = []
    for bought in baskets:
        pairs = [(-Fraction(n, together[a, a]), -n, a, b) for (a, b), n in together.items() if a in bought and b not in bought]
        if pairs:
            affinity, n, a, b = min(pairs)
            offers.append((list(bought), a, b, -n, float(-affinity)))
    return offers


def bundle_offers(segments: DataFrame, clean: DataFrame, segment: str = "Loyalists",
                  categories: list[str] = KNOWN_CATEGORIES) -> DataFrame:
    """The best category to offer to each member of ``segment``, next to one that the member has bought.

    Only what the segment's members buy in ``categories`` counts.  Members without a
    pair (no such order, or nothing left to offer) have no row.

    What to offer depends only on the set of categories a customer has bought.
    There are at most 2 ** 8 sets of eight categories, however many customers there
    are, so only the number of customers with each set is gathered.
    """
    bought = clean.where(F.col("category").isin(list(categories))).groupBy("customer_id").agg(
        F.sort_array(F.collect_set("category")).alias("bought"))
    members = segments.where(F.col("customer_segment") == segment).select("customer_id", "name", "email").join(bought, "customer_id")
    baskets = {tuple(r.bought): r["count"] for r in members.groupBy("bought").count().collect()}
    offers = members.sparkSession.createDataFrame(best_offers(baskets), _OFFERS)
    return members.join(F.broadcast(offers), "bought").drop("bought")
