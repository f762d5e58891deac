"""Customer analytics for an online marketplace, built on Spark DataFrames.

The library turns a raw layer of marketplace tables (customers, orders, items,
payments, products, sellers, reviews, geolocation and category names) into an
analytics layer of dimensions and facts, checks and profiles both layers, and
answers revenue, growth, product, seller, customer and cohort questions. Every
operator is a function from DataFrames to a lazy DataFrame, so Spark plans,
partitions and shuffles the work.
"""

__version__ = "0.1.0"
