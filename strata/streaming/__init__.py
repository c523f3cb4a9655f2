"""Structured Streaming forms of the jobs.

The stream source is the arrivals feed: one small record per delivered file
(its delivery id, feed, folder, name, size and arrival time), written as files
appear.  Each micro-batch reads the contents of its files by path with the
declared schema, so empty files are seen too and a file is always complete
within its micro-batch.  Every micro-batch writes its output under its batch
id, replacing what a failed attempt of the same batch left, so a retried
micro-batch takes effect once; the checkpoint lets a restart resume after the
last finished micro-batch.
"""
