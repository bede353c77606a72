"""Named jobs over the postings tables; each takes (spark, data_dir)."""
