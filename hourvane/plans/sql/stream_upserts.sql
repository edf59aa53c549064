SELECT locationtime, timezoneloc, temp, clouds, weather_description, put_id FROM $after_puts
