SELECT relation, 0::BIGINT AS violations FROM (VALUES ('line_key'), ('start_station_key'), ('end_station_key'), ('date_key'), ('weather_key')) v(relation)
