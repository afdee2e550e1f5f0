"""Models for calibrated difficulty and ability, prediction, segmentation and anomaly detection."""
