"""Structured Streaming jobs over feeds that land as files.

Each job writes micro-batch results through ``foreachBatch`` into a folder per
batch id, overwriting that folder when a batch is replayed after a failure, so a
restart from the checkpoint neither loses nor repeats rows. Readers of the
landed tables resolve the latest version of each key.
"""
