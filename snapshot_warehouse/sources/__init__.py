"""Scans of the delivery log, the landed lines, the dimensions and CSV folders."""
