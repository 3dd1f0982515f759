"""Column -> Column functions: text cleaning, tokenising, arrays, hashing."""
