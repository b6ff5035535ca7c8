"""rankmatch: one-versus-one matchmaking and match-quality analytics on Apache Spark.

The package turns raw join requests into typed, rating-banded requests, pairs them
by engagement (predicted churn) or by skill, and evaluates load-test runs by rating
gap, churn, waiting time and throughput. Every job is a DataFrame -> DataFrame
function; continuous variants use Structured Streaming with the same expressions.
"""

__version__ = "0.2.0"
