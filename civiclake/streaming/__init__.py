"""Structured Streaming jobs that update tables incrementally as records arrive.

Records can arrive weeks late and must still be counted, so no job sets a watermark. Each job stores
its checkpoint and tables in one directory, and restarts from it without data loss or duplicates.
"""
