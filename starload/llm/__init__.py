"""Operations that turn a raw text corpus into training data.

Each module holds one operation with its own general interface and, beside it, the job that applies the
operation to the landed tables. Jobs take `(spark, source_dir)`.
"""
