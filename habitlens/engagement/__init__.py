"""Social post engagement analytics: views by hashtag, month and time of day."""
