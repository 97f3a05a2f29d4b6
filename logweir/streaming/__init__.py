"""Structured Streaming jobs: the ingest stages, and live views of the topics.

Lines can arrive over a day late and some clocks are decades off, so a watermark would drop valid
traffic, and without one Spark's state store would grow unbounded. The live views therefore keep
their state in their output tables, and each micro-batch reads only the affected partitions.
"""
