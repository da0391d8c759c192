"""tickstats: futures tick data turned into volume and volatility tables on Spark.

Every operator takes and returns DataFrames, so the same code runs on a laptop
in local mode and on a cluster. ``tickstats.plans`` holds the end-to-end jobs,
each a function of ``(spark, data_dir)``.
"""

KEY = ["instrument", "maturity", "trade_date"]
CONTRACT = ["instrument", "maturity"]
