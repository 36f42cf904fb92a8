SELECT * FROM (VALUES ('dim_date', 14), ('dim_line', 8), ('dim_station', 10), ('dim_weather', 10), ('dim_incident', 10),
                      ('fact_trip', 22)) v(table_name, column_count)
