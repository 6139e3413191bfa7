"""Whole loads composed from operators: one batch load, repeated loads and sheet loads."""
