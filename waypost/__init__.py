"""Waypost builds a geocoded catalogue of attractions from a crawl log and a geocoder log."""

__version__ = "0.1.0"
