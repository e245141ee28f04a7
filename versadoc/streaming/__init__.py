"""Structured Streaming jobs over document write logs, feeds and lookup requests.

Each job keeps a checkpoint, writes through an idempotent sink (a file sink,
or ``foreachBatch`` writing one partition per micro-batch with dynamic
overwrite), and can be stopped and restarted without loss or doubles.
"""
