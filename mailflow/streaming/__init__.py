"""Structured Streaming forms of the jobs, for mail arriving in a drop folder.

The pipeline has three layers, each a streaming query with its own
checkpoint:

* ingest: feed files -> parsed first deliveries -> ``messages`` and
  ``rejects`` tables (one folder per micro-batch, written once even when a
  batch is replayed after a failure, so restarts neither lose nor repeat
  rows);
* counts: ``messages`` -> running counts per key, appended as an update log
  whose latest value per key is the current count;
* replies: ``messages`` -> reply pairs within watermarked tumbling windows,
  and each subject's fastest reply in state that never expires.
"""
