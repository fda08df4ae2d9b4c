"""Column expressions for text cleaning, parsing, monetary amounts, arrays and binning."""
