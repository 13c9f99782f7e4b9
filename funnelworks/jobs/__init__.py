"""Scheduled jobs. Each validates its input, writes under ``output_dir`` and returns its main result.

If ``output_dir`` is omitted, the job does a trial run in a new directory under ``spark.checkpoint.dir``.
"""
