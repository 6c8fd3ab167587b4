"""Data quality, dealer and liquidity analytics built on the cleaned trades."""
