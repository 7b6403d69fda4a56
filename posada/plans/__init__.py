"""Loaders, business analyses and lake jobs built from DataFrame plans."""
