"""Operators that clean and measure text corpora before language models are trained on them."""
