"""Skew-resistant query patterns for large datasets: joins, rankings and connected components."""
