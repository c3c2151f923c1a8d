"""Per-feed transformations built from the operators: contacts, evaluations
and conversation analyses."""
