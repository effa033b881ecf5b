"""Generic DataFrame operators; the title-specific queries live in ``plans``."""
