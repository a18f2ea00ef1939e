"""Column-level functions: JSON trade codecs and self-describing record codecs."""
