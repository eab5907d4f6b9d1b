"""Preparation of training text: filtering, deduplication, scans, mixing and archives."""
