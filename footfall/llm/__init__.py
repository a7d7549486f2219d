"""Text corpus preprocessing for language model training.

Operators read only the columns they specify, usually ``doc_id`` and ``text``, so extra input
columns never collide with output columns. Unless documented otherwise, null text is treated as
empty, long texts are not truncated, and empty input produces empty output. There are two kinds of
operator:

- Per-document operators return one row per input row, regardless of its id.
- Cross-document operators need ids to distinguish documents. They drop rows with a null id and
  deduplicate rows that share an id, keeping the lexicographically greatest text.

Intermediate results are materialized as Parquet under ``spark.checkpoint.dir``, so losing an
executor only reruns its active tasks. Call ``footfall.workspace.release`` after writing results.
"""
