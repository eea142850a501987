"""Page-level document embedding on Spark.

Files become pages, pages become token matrices through an injected encoder,
matrices are pooled into one vector per page, and the vectors live in Parquet
collections that can be appended to, listed, searched, deleted from and
exported. Every operator is a function from DataFrame to DataFrame, or from
Column to Column, so Catalyst plans the work.
"""

__all__ = ["session"]
