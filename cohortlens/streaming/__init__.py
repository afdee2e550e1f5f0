"""Structured Streaming versions of the reports and feeds.

No stream sets a watermark, because late rows must be counted however late they arrive. Each stream
stores its checkpoint and tables in one folder, and restarting from that folder resumes processing
with exactly-once semantics.
"""
