"""Plans that run a single operator on a data directory, to inspect one pipeline stage in isolation."""
