"""snaprank: rank one area among all areas on periodic public-health snapshots, on Spark.

Records arrive as JSON messages on a topic (one area's figures per message). The library
validates and types them, groups each snapshot key's bursts into event-time sessions,
works out where a chosen area stands on six figures in every session, and publishes one
report per session. The same DataFrame transforms serve batch tables and Structured
Streaming; sources and sinks are the only parts that know which mode is in use.
"""

from snaprank.settings import RankingSettings, DEFAULT_SETTINGS

__all__ = ["RankingSettings", "DEFAULT_SETTINGS"]
