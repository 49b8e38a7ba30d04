"""Structured Streaming jobs that incrementally update tables from sales and feedback streams.

Sales can arrive months late and duplicate responses can arrive at any time, so the jobs use no
watermarks and never drop late data. Each job checkpoints to its own output directory; restarting
with the same directory resumes processing without data loss or duplicates.
"""
