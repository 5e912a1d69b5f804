"""Structured Streaming jobs over landed files.

Every job reads a folder (or glob) of landed Parquet files as a file stream,
processes each micro-batch with ``foreachBatch`` and keeps its state in
warehouse tables rather than in the state store: a micro-batch reads the
partitions of the stored state it touches, merges, and rewrites them.  All
merges are idempotent, so the at-least-once replay of a micro-batch after a
failure changes nothing, and no reading is ever dropped for lateness (there
is no watermark).  The checkpoint location records which files were read, so
a restart reads no file twice and loses none.
"""
