"""Analytics for app store listings."""
