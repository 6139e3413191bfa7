"""DataFrame operators: staging, matching and merging, numbering, sheets and catalog checks."""
