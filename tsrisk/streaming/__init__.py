"""Structured Streaming jobs.

Each job reads tables in the data directory as file streams, writes its outputs and checkpoint to its own `out_dir`,
and returns its result table. Rerunning with the same `out_dir` resumes from the checkpoint and processes new files.
By default a job stops once all available data is processed; use `TriggerConfig` to keep it running. Order-dependent
jobs require files to arrive in order.
"""
