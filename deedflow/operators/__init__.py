"""Read-only DataFrame transformations."""
