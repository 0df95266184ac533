"""Runnable jobs. Each takes a Spark session and the input table directory, and returns a report DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Streaming jobs also take a trigger configuration (``pace``) and by default stop
once all available data is processed.
"""
