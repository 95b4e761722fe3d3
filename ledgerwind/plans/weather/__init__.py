"""Jobs that process logged responses from a current-weather API."""
