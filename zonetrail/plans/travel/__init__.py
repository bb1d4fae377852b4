"""Travel reports: home cities, trips, routes between zones and per-user mobility."""
