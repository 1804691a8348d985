"""Web archives: WARC files and their CDXJ indexes, packaged in ZIP files as in the WACZ format.

Spark's readers do not support byte-range reads, so tasks open archives through Arrow file
systems: shared mounts, `hdfs://`, `s3://` and `gs://`.
"""
