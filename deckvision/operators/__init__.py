"""DataFrame operators that take tables and models, independent of where those are stored."""
