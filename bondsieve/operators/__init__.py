"""Data cleaning steps, each implemented as a DataFrame transformation."""
