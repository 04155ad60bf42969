"""encore: customer-insight analytics for a digital media store, on Apache Spark.

Every job takes DataFrames (or a folder of Parquet tables) and returns a lazy
DataFrame; nothing data-sized is collected on the driver.
"""

__version__ = "0.1.0"
