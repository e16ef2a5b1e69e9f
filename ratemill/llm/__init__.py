"""Text corpus preparation for language-model training: filtering, deduplication, tokenisation and output.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. They alias these columns
internally, so additional columns never cause name collisions. Documents are never split for processing, so a task's
memory use is a fixed working set plus a multiple of the longest text.
"""
