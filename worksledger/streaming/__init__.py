"""Tables updated incrementally with Structured Streaming.

Rows can arrive weeks late and must not be dropped, so these queries don't use watermarks. State is
kept in RocksDB or in persisted tables rather than on the heap. Each call processes the data that has
arrived since the previous call, then stops. Checkpoints are stored in the warehouse alongside their tables.
"""
