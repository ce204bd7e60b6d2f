"""DataFrame-to-DataFrame operators that work on any schema and compose with `transform`."""
