"""Zone-level reports that supplement the zone mart: activity over time, audience and geography."""
