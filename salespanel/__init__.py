"""salespanel: car-sales panels on Spark.

Collectors land wide files (one line per brand, model and price text, one
cell per month or week). This package checks every landed file, turns each
source's current valid file into long facts and builds the sales reports on
top: model trends, brand totals, year-over-year growth, shares, cross-tabs
with totals, snapshot history and collector health.

Everything is expressed with the DataFrame API so Catalyst can prune columns,
push filters into the Parquet scan and aggregate partially before shuffles.
"""

__version__ = "0.1.0"
