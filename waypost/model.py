"""Key columns that identify rows, and sort orders that determine which row is the latest."""

# A file holds the lines for one site and state; a record is one line of a file.
FILE_KEYS = ("site_id", "state_code")
RECORD_KEYS = (*FILE_KEYS, "line_no")
RECORD_FIELDS = ("url", "name", "address")

# Timestamps can tie, so each sort order ends with unique tiebreaker columns.
FETCH_ORDER = ("fetched_at", "fetch_id")
LOOKUP_ORDER = ("requested_at", "lookup_id")
RECORD_ORDER = ("harvested_at", *RECORD_KEYS)
PLACE_ORDER = ("published_at", "place_id")

# Columns added to a record from the geocoder response.
PLACE_FIELDS = ("formatted_address", "lat", "lng", "types", "county", "state")
PLACE_FIELDS_SCHEMA = (
    "formatted_address string, lat double, lng double, types array<string>, "
    "county string, state string"
)
