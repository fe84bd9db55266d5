"""playlake: a Spark-native data lake for player-session events.

Game clients emit a ``start`` and an ``end`` event per play session.  This
package loads those events into a date-partitioned raw zone without loading an
event twice, folds them into one row per session (in batch or with Structured
Streaming), keeps keyed serving tables for two lookups, and answers the
analytical questions asked of the sessions table.  Everything runs as
DataFrame / SQL plans over Parquet.
"""

__all__ = ["schemas"]
