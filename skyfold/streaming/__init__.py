"""Structured Streaming jobs: continuous ingest, the monitor log, the live hourly
profile and the poll stream.

Every job keeps its progress in a checkpoint folder, so a restart resumes
where it stopped, and writes each micro-batch to a folder named after the
batch id, so a batch replayed after a failure overwrites its own output
instead of adding rows twice.
"""
