"""Jobs that move data between the stages: ingest, load, backfill and maintenance."""
