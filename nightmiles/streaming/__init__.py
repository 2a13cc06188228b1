"""Long-running Structured Streaming jobs.

Each job stores its checkpoint and tables in one directory. When restarted with that directory, it
resumes without data loss or duplicates. Results do not depend on micro-batch boundaries.
"""
