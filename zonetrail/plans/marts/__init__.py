"""The three published marts (users, zones, friend suggestions) and their daily refresh."""
