"""Domain-agnostic DataFrame operators. Each tolerates data skew from a hot key."""
