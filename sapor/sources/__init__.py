"""Readers and writers: landed pages, the versioned catalog and raw sheet lines."""
