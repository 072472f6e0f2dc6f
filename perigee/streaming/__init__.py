"""Restartable streams: incremental loads, a maintained current table, running
per-date counts and streaming feed ingest. Each keeps a checkpoint, runs with
an ``availableNow`` trigger by default (process what is there, then stop) and
can run continuously with a processing-time trigger instead."""
