"""Readers that turn each input layout into the standard order-lines table."""
