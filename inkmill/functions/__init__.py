"""Column expressions for images and splits, and conversions between Arrow and NumPy."""
