"""Structured Streaming jobs that update results incrementally as files arrive.

Each job processes all available files and then returns its output table. When rerun with the
same ``out_dir``, it resumes from its checkpoint and reads only new files. No job uses a watermark:
late data is never dropped, and results are independent of arrival order and batch boundaries.
"""
