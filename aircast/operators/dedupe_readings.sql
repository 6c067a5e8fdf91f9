WITH
-- @include readings_base
SELECT * FROM dedup
