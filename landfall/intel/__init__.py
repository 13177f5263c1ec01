"""Analytics on threat-intelligence feeds: current-state views, matches and estimates."""
