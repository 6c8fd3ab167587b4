"""Spark ML models of report withdrawals, price outliers and liquidity classes."""
