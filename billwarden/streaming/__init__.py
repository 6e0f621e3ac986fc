"""Incremental jobs built on Structured Streaming.

The jobs use no watermarks, because rows can arrive weeks late and must still be processed. State is
therefore kept in RocksDB, off the executor heap.
"""
