"""Structured Streaming jobs over arriving export files and integrated orders.

Every job reads files as they arrive with a file stream source, processes each
micro-batch with ``foreachBatch`` and writes the batch's output under a folder
named after the batch id, overwriting it, so that a replayed batch rewrites the
same output instead of adding to it.  The source's checkpoint records which
files were processed, so a restarted stream neither repeats nor skips a file.
"""
