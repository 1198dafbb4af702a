"""Tables updated incrementally as files arrive. A restart reads only new files, with no data loss or duplicates."""
