"""Row-level column expressions for pages, lines, geocoder responses and points."""
