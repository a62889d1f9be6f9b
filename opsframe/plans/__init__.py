"""Jobs of ``(spark, root)``: each reads named tables under ``root`` and returns its result.

Each module also carries, as constants, reference SQL that states what a job
returns over the same tables registered as views under their names.
"""
