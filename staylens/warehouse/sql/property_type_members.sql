-- The room type dimension without its keys, whose values are free.
SELECT DISTINCT room_type, {room_category} AS category, NULL::INT AS typical_guests
FROM {clean_listings}
WHERE room_type IS NOT NULL
