"""Vendor jobs: address history, duplicate detection and segmentation by data delivery patterns."""
