"""Structured Streaming jobs over purchase lines, carts and shop exports.

Each job takes a streaming DataFrame from any source and stores its checkpoints and tables in one directory.
When restarted on that directory, it resumes from its checkpoint with exactly-once semantics. No job sets
a watermark: late data is always processed, so state is stored on disk and never expires.
"""
