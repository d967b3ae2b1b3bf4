"""Column expressions: names, number rules, rounding and tick codecs."""
