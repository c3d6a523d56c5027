"""Music-catalog reports and word-overlap recommendations on Apache Spark."""
