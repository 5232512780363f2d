"""Prepare text for language model training: extract, score, filter, deduplicate and pack.

All operators follow these conventions:

- Input column names are parameters. Other columns are passed through or ignored regardless of
  their names, and an output column overwrites an input column of the same name.
- Null text is treated as an empty string, and input text is never truncated.
- Results do not depend on input partitioning, so failed tasks can be retried safely.
"""
