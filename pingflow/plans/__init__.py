"""Composed runs and one ready-made job per result table."""
