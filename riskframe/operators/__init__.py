"""Reusable DataFrame transformations. Some scan their input once to fit a few statistics."""
