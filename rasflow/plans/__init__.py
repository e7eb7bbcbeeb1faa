"""End-to-end jobs: batch views, speed views, history upkeep and reports."""
