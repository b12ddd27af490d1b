"""Small column expressions shared by the operators."""

from basketlab.functions.expressions import label, ratio, render_items

__all__ = ["label", "ratio", "render_items"]
