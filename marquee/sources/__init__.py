"""Readers and writers: the Parquet catalog, title TSV files and CSV export."""
