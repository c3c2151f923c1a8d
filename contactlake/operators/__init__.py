"""DataFrame operators: flatten, deduplicate, merge, reconcile, quality checks,
audit-log reassembly and chain following."""
