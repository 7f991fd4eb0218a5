"""Operators that prepare text for language-model training: quality rules, near and substring
deduplication, benchmark decontamination, secret scans, classifiers, WARC archives, chat
clean-up and sequence packing.

Each module holds one operator with its own interface, and beside it the job that applies the
operator to a folder of tables. Nothing outside this package imports it.
"""
