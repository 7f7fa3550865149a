"""Structured Streaming jobs for incoming image files, descriptor rows and annotation documents.

Each ``start_*`` function takes a stream and an output folder, and returns the running query. The checkpoint is
stored in that folder, so a restarted job resumes without losing or duplicating rows. By default a job stops after
processing all available data; pass a trigger ``interval`` such as ``"1 minute"`` to keep it running.

None of the jobs sets a watermark, because input can arrive arbitrarily late and must still be processed.
"""
