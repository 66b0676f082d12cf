"""Skew-resistant DataFrame operators that stay distributed when a hot key holds a large share of the rows."""
