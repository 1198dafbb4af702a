"""The landing zone for raw files: file inventory, malformed line detection, and feed loads and conversions."""
