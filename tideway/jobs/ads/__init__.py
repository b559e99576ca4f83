"""Jobs that process ad impressions and clicks."""
