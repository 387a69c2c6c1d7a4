"""Spark-native market sentiment engine.

Cleans scraped price bars and social posts, finds ticker mentions, scores
sentiment, discovers topics, joins daily sentiment to prices and trains
per-ticker forecasters, keyed by ticker so one job covers many instruments.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
