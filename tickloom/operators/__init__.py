"""Domain-independent DataFrame operators that stay balanced under key skew."""
