"""Checks that show what the standard reports and their loads would silently drop or distort."""
