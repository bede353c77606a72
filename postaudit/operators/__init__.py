"""Generic DataFrame -> DataFrame operators: profiling, quality audits, statistics."""
