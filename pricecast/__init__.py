"""Price forecasting on Spark.

Reads weekly retail price observations, removes price outliers, builds
calendar and category features, backtests linear, random-forest and
boosted-tree regressors month by month, and publishes and consumes the
resulting actual-versus-predicted series as message streams.

Every operator takes and returns ``pyspark.sql.DataFrame`` objects; the
package holds no session and does no work on import.
"""

__all__ = ["schema"]
