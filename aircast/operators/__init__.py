"""DataFrame -> DataFrame operators over readings, weather and stored rows."""
