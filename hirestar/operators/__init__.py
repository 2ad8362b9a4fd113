"""Operators over a ``Star``: views, analyses, KPIs, scorecards, checks and changes."""
