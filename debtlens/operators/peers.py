"""Find countries that owe the same kinds of debt to the same creditors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from debtlens.operators.records import STOCKS_OWED_SQL

#: Peers listed for each country.
PEERS = 5


def similar_borrowers(owed: DataFrame, peers: int = PEERS) -> DataFrame:
    """The ``peers`` countries whose mix of debts is most like each country's own.

    ``owed`` has one ``amount_usd`` per country, creditor area and series, such
    as the creditor breakdown of debt stocks. The similarity is the cosine of two
    countries' amounts. Countries that share no debt are no peers; of equal
    similarities, the smaller code comes first.
    """
    amount = F.col("amount_usd").cast("double")
    sizes = owed.groupBy("country_code").agg(F.sqrt(F.sum(amount * amount)).alias("size")).filter("size > 0")
    item = ["counterpart_area_code", "series_code"]
    weights = owed.join(sizes, "country_code").select(*item, "country_code", (amount / F.col("size")).alias("weight"))
    others = weights.select(*item, F.col("country_code").alias("peer_code"), F.col("weight").alias("peer_weight"))
    # Countries meet only at debts that both have, each pair once, and products are summed before they are shuffled.
    products = weights.join(others, item).filter("country_code < peer_code").groupBy("country_code", "peer_code")
    pairs = products.agg(F.round(F.sum(F.col("weight") * F.col("peer_weight")), 6).alias("similarity")).filter("similarity > 0")
    sides = F.array(F.struct("country_code", "peer_code"), F.struct(F.col("peer_code").alias("country_code"), F.col("country_code").alias("peer_code")))
    both = pairs.select(F.explode(sides).alias("pair"), "similarity").select("pair.*", "similarity")
    rank = F.row_number().over(Window.partitionBy("country_code").orderBy(F.desc("similarity"), "peer_code"))
    return both.withColumn("peer_rank", rank).filter(F.col("peer_rank") <= peers).select("country_code", "peer_code", "peer_rank", "similarity")


SIMILAR_BORROWERS_SQL = f"""
WITH owed AS ({STOCKS_OWED_SQL}),
sizes AS (SELECT country_code, sqrt(sum(amount_usd::DOUBLE ** 2)) AS size FROM owed GROUP BY ALL),
pairs AS (
  SELECT a.country_code, b.country_code AS peer_code, sum(a.amount_usd::DOUBLE * b.amount_usd::DOUBLE) AS product
  FROM owed a JOIN owed b USING (counterpart_area_code, series_code) WHERE a.country_code <> b.country_code GROUP BY ALL
),
alike AS (
  SELECT p.country_code, peer_code, round(product / (a.size * b.size), 6) AS similarity
  FROM pairs p JOIN sizes a ON a.country_code = p.country_code JOIN sizes b ON b.country_code = peer_code
  WHERE a.size > 0 AND b.size > 0
)
SELECT country_code, peer_code, CAST(row_number() OVER (PARTITION BY country_code ORDER BY similarity DESC, peer_code) AS INTEGER) AS peer_rank, similarity
FROM alike WHERE similarity > 0 QUALIFY peer_rank <= {PEERS}
"""
