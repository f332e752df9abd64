"""Column expressions: calendar keys, numeric guards, window features, metrics and labels."""
