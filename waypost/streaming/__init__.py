"""Streaming jobs that update tables as fetches, geocoder lookups and detail lines arrive.

Late rows must never be dropped, so there are no watermarks: the output tables hold the state, and
every micro-batch is merged into them exactly once. The jobs share the signature of `waypost.jobs`.
Each processes the available files and returns; rerun it with the same ``out_dir`` to process the
files that have arrived since. With ``poll_seconds`` it runs continuously instead.
"""
