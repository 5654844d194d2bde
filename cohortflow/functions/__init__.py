"""Column expressions: entitlement digits, store shares, prices, the normal distribution, parsing."""
