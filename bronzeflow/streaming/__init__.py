"""Structured Streaming versions of the ingestion and monitoring jobs.

Each job reads a landing folder as a file stream, one file per micro-batch
in file-modification order, and writes through ``foreachBatch`` into the
batch-published store.  A micro-batch's outputs are written under a batch id
derived from its epoch, so a batch replayed after a restart overwrites its
own unpublished files and publishes once; the checkpoint records which files
each epoch took, so no file is lost or taken twice.
"""
