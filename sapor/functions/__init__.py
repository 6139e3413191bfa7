"""Column-level helpers: JSON literal rules, name keys and the strict page scanner."""
