"""Clickstream analytics for the music service: page views, listening habits, downgrades and downgrade risk."""
