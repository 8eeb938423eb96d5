"""Retail warehouse jobs composed from the operators."""
