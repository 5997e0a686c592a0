"""Scheduler entry points that take paths and simple values and return counts or a streaming query.

Every public function in this package's modules is a subcommand. Functions annotated as returning
a DataFrame get an ``--output`` option for writing the result.
"""
