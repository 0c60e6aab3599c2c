"""Domain-agnostic DataFrame operators that are robust to heavy key skew."""
