"""Structured Streaming jobs that incrementally update stored tables.

Each job stores its tables and Spark checkpoint in one directory. Restarting on that directory
resumes from the checkpoint, and a retried batch overwrites its earlier attempt. There are no
watermarks: a bar may be corrected years later, so late data is never dropped.
"""
