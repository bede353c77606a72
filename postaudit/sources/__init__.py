"""Inputs and sinks: table readers, landed page files, the raw postings table."""
