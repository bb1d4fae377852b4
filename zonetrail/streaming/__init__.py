"""Structured Streaming jobs that read event log files from a landing directory.

Rows can arrive weeks late and must still be counted, so no job uses a watermark. Without one,
stateful operators would retain the entire log in the executors' state stores. State is kept in
Parquet tables instead, and each micro-batch recomputes only the affected keys and weeks.
"""
