"""shelfwise: demand planning and inventory analytics on Apache Spark.

Weekly sell-out data of a consumer-goods distributor goes in; validated
sales, a classified sales grid, per-SKU forecasts, forecast accuracy,
reorder plans, segments, supplier and outlet scorecards, purchase orders,
batch expiry status and a TF-IDF retrieval index come out.  Every operator
is a function from Spark DataFrames to a DataFrame, so Catalyst plans the
whole chain and nothing is collected to the driver.
"""

__version__ = "0.1.0"
