"""Revenue, tax and data-quality jobs for a multichannel, cross-border retailer."""

__version__ = "0.1.0"
