"""The three standard reports and drill-downs into their intermediate results."""
