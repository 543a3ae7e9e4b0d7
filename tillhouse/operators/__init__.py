"""Domain-agnostic DataFrame operators. Each documents how it handles data skew."""
