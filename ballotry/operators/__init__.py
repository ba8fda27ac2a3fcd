"""General-purpose DataFrame operators that give exact results and stay parallel under key skew."""
