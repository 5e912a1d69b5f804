"""Reading landed payloads and stored tables, and decoding the JSON feeds."""
