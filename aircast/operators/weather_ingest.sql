WITH
-- @include weather_base
SELECT * FROM weather
