"""Readers and writers: export lines, manifests, catalogs, CSV files and the table store."""
