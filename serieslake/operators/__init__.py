"""Domain-independent DataFrame operators that remain parallel under heavy key skew."""
