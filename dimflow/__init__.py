"""dimflow: dimensional warehouse building blocks on Spark.

Schema-generic DataFrame operators for curating raw deliveries, keeping Type 2
slowly changing dimensions with reproducible surrogate keys, upserting keyed
tables stored as versioned Parquet snapshots, and assembling fact tables, with a
property-sales warehouse (brokers, listings, sales) declared on top of them.
"""

__version__ = "0.1.0"
