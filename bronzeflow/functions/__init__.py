"""Column functions: value conversions, strict JSON checks and CSV splitting."""
