"""DataFrame operators: trade cleaning, ordered sequences, change folding, sheets."""
