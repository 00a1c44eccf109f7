"""Zero-rate curve validation, storage and interpolation, and cash flow valuation."""
