"""Jobs that prepare text corpora: scoring, deduplication, decontamination, tokenization, archives and extraction."""
