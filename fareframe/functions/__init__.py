"""Column-level building blocks: schema conversion rules and per-trip features."""
