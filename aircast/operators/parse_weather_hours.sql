WITH
-- @include weather_base
SELECT * FROM w_hours WHERE event_time IS NOT NULL
