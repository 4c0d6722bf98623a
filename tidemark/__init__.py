"""tidemark: a Spark-native real-time warehouse for an online shop.

App logs and database change records go in; cleaned detail logs, routed fact
topics, dimension tables, joined order and payment facts, and 10-second
visitor, product and province statistics come out. Every job is a DataFrame
plan that runs the same way over a backfill table or a Structured Streaming
source.
"""

__version__ = "0.1.0"
