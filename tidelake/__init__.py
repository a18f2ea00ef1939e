"""tidelake: a market-trade lakehouse on Spark.

Ingests JSON trade records and feed frames into typed tables, loads CSV sheet
exports, folds database change logs into current tables and answers analytic
queries over the results, all with DataFrames, Spark SQL and Structured Streaming.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
