"""Column expressions: text cleaning, canonical codes, number and money parsing."""
