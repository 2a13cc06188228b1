"""End-to-end jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write files accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Their result is read back from the written output.
"""

from datetime import date

# Default reporting date for jobs. The CLI passes the current date instead.
DEFAULT_AS_OF = date(2024, 11, 5)
