"""Domain packs: schemas, business constants and short compositions of the generic operators.

Each module exposes DataFrame-in, DataFrame-out operators named after the business question, jobs
that take ``(spark, source_dir)`` and read the pack's tables from that folder, and the reference
SQL that states what each job returns.
"""
