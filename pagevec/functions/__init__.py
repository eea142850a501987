"""Column-to-Column building blocks: matrices, vectors, file names, ids."""

from pagevec.functions import files, tokens

__all__ = ["files", "tokens"]
