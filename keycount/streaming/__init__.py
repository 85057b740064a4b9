"""Structured Streaming jobs over an activity stream (files arriving in a folder).

Every job keeps its progress and state in a checkpoint folder, so stopping and starting it again
neither loses nor double counts rows.  Jobs run with ``trigger(availableNow=True)``: they process
what has arrived and stop; run them again (or with a processing-time trigger) as files keep
arriving.
"""
