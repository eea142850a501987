"""Preparing text corpora for training language models: language, quality,
secrets, duplicates of every grain, benchmark leaks, source mixing and chat
records. Every operator takes and returns DataFrames."""
