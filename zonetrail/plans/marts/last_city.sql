SELECT user_id, zone_id, city, timezone, ts, {city_clock} AS local_time FROM {latest_messages}
